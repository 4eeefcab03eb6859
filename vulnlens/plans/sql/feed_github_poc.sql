-- Index files in a year folder whose first id after the Github heading is their own.
SELECT DISTINCT stem AS CVE_ID, CAST(1 AS INTEGER) AS POC_In_Github
FROM (
    SELECT regexp_extract(path, '(?:^|/)[0-9]{4}/([^/]+)\.md$', 1) AS stem,
           regexp_extract(content, '(?i:#### github)\s*-\s*(?s:.*?)(CVE-[0-9]{4}-[0-9]+)', 1) AS first_id,
           content
    FROM poc_files
    WHERE regexp_matches(path, '(?:^|/)[0-9]{4}/[^/]+\.md$')
)
WHERE stem <> '' AND first_id = stem AND NOT contains(content, 'No PoCs found on GitHub currently.')
