-- Non-rejected records modified from midnight two days before the last run through the run's start.
WITH run AS (SELECT MAX(CAST(pulled_at AS DATE)) AS day FROM nvd_records)
SELECT landing_id, cve_id, last_modified, vuln_status
FROM nvd_records, run
WHERE TRY_CAST(last_modified AS TIMESTAMP) BETWEEN CAST(run.day - 3 AS TIMESTAMP)
                                              AND CAST(run.day AS TIMESTAMP) + INTERVAL '2 hours 30 minutes'
  AND coalesce(lower(trim(vuln_status)), '') <> 'rejected'
