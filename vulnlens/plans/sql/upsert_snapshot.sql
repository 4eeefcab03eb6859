-- Per CVE id the last-arriving delta row, else the last-arriving full-pull row.
SELECT cve_id, landing_id, last_modified, vuln_status
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY cve_id
        ORDER BY (pull_kind = 'delta') DESC, pulled_at DESC, start_index + page_pos DESC, landing_id DESC) AS rn
    FROM nvd_records
    WHERE pull_kind IN ('full', 'delta')
)
WHERE rn = 1
