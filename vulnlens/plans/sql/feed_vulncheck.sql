-- Every id of every record's cve list.
SELECT DISTINCT id AS CVE_ID, CAST(1 AS INTEGER) AS Vulncheck_KEV
FROM (SELECT unnest(cve) AS id FROM vulncheck_kev)
WHERE id IS NOT NULL
