-- First CVE id of each distinct codes value.
SELECT DISTINCT regexp_extract(codes, 'CVE-[0-9]{4}-[0-9]{4,7}') AS CVE_ID, CAST(1 AS INTEGER) AS ExploitDB
FROM exploitdb_rows
WHERE codes IS NOT NULL AND regexp_matches(codes, 'CVE-[0-9]{4}-[0-9]{4,7}')
