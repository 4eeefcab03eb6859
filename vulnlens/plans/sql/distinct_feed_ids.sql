-- (feed, CVE id) for every id each feed names; probabilities of the run date.
WITH run AS (SELECT MAX(CAST(pulled_at AS DATE)) AS day FROM nvd_records)
SELECT DISTINCT feed, CVE_ID FROM (
    SELECT 'kev' AS feed, cve_id AS CVE_ID FROM kev_entries
    UNION ALL
    SELECT 'epss', cve FROM epss_scores, run WHERE data_date = run.day
    UNION ALL
    SELECT 'exploitdb', regexp_extract(codes, 'CVE-[0-9]{4}-[0-9]{4,7}') FROM exploitdb_rows
    WHERE codes IS NOT NULL AND regexp_matches(codes, 'CVE-[0-9]{4}-[0-9]{4,7}')
    UNION ALL
    SELECT 'metasploit', ref FROM (SELECT unnest("references") AS ref FROM msf_modules) WHERE starts_with(ref, 'CVE-')
    UNION ALL
    SELECT 'github_poc', stem FROM (
        SELECT regexp_extract(path, '(?:^|/)[0-9]{4}/([^/]+)\.md$', 1) AS stem,
               regexp_extract(content, '(?i:#### github)\s*-\s*(?s:.*?)(CVE-[0-9]{4}-[0-9]+)', 1) AS first_id, content
        FROM poc_files WHERE regexp_matches(path, '(?:^|/)[0-9]{4}/[^/]+\.md$'))
    WHERE stem <> '' AND first_id = stem AND NOT contains(content, 'No PoCs found on GitHub currently.')
    UNION ALL
    SELECT 'project_zero', regexp_extract(path, 'CVE-[0-9]{4}-[0-9]*') FROM rca_tree
    WHERE path <> '' AND regexp_matches(path, 'CVE-[0-9]{4}-[0-9]*')
    UNION ALL
    SELECT 'nuclei', template_id FROM nuclei_templates WHERE template_id IS NOT NULL
    UNION ALL
    SELECT 'vulncheck', id FROM (SELECT unnest(cve) AS id FROM vulncheck_kev) WHERE id IS NOT NULL
)
