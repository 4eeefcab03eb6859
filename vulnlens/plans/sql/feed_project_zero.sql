-- First 'CVE-dddd-' match (digits optional) of each non-empty path.
SELECT DISTINCT regexp_extract(path, 'CVE-[0-9]{4}-[0-9]*') AS CVE_ID, CAST(1 AS INTEGER) AS Google_Project_Zero
FROM rca_tree
WHERE path <> '' AND regexp_matches(path, 'CVE-[0-9]{4}-[0-9]*')
