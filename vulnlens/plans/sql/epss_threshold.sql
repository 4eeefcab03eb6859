-- Threshold flag (0.4 counts) and the percentile as percent text with two decimals.
WITH run AS (SELECT MAX(CAST(pulled_at AS DATE)) AS day FROM nvd_records),
rows AS (
    SELECT cve, MAX(epss) AS epss, arg_max(percentile, epss) AS percentile
    FROM epss_scores, run WHERE data_date = run.day GROUP BY cve
)
SELECT cve AS CVE_ID,
       epss AS EPSS,
       CAST(CASE WHEN epss IS NULL THEN NULL WHEN epss >= 0.4 THEN 1 ELSE 0 END AS INTEGER) AS EPSS_Above_Threshold,
       CASE WHEN percentile IS NULL THEN NULL ELSE printf('%.2f', percentile * 100) || '%' END AS EPSS_Percentile
FROM rows
