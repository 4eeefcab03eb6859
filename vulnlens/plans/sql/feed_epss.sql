-- The run date's probabilities, one row per cve; the run date is the latest NVD pull's date.
WITH run AS (SELECT MAX(CAST(pulled_at AS DATE)) AS day FROM nvd_records)
SELECT cve AS CVE_ID, MAX(epss) AS EPSS, arg_max(percentile, epss) AS EPSS_Percentile, ANY_VALUE(run.day) AS data_date
FROM epss_scores, run
WHERE data_date = run.day
GROUP BY cve
