-- The morning after the latest run: the latest date within one day that has rows, one row per cve.
WITH run AS (SELECT MAX(CAST(pulled_at AS DATE)) + 1 AS day FROM nvd_records),
chosen AS (SELECT MAX(data_date) AS day FROM epss_scores, run WHERE data_date BETWEEN run.day - 1 AND run.day)
SELECT cve, data_date, MAX(epss) AS epss, arg_max(percentile, epss) AS percentile
FROM epss_scores, chosen
WHERE data_date = chosen.day
GROUP BY cve, data_date
