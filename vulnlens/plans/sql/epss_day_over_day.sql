-- Probability on the last two scored days and the threshold crossing between them.
WITH run AS (SELECT MAX(CAST(pulled_at AS DATE)) AS day FROM nvd_records),
b AS (SELECT cve, MAX(epss) AS e FROM epss_scores, run WHERE data_date = run.day - 1 GROUP BY cve),
a AS (SELECT cve, MAX(epss) AS e FROM epss_scores, run WHERE data_date = run.day GROUP BY cve)
SELECT b.cve, b.e AS epss_before, a.e AS epss_after, a.e - b.e AS delta,
       CASE WHEN b.e < 0.4 AND a.e >= 0.4 THEN 'up' WHEN a.e < 0.4 AND b.e >= 0.4 THEN 'down' ELSE 'none' END AS crossed
FROM b JOIN a USING (cve)
