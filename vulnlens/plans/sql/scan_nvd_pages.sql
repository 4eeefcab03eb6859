-- Every landed record unchanged, with its position in its pull.
SELECT landing_id, pulled_at, pull_kind, start_index + page_pos AS arrival, cve_id, last_modified, vuln_status
FROM nvd_records
