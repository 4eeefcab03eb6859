-- One accepted record per CVE id (absent ids share 'Unknown CVE_ID'): first path in byte order, and the copies.
WITH accepted AS (
    SELECT path, t FROM (
        SELECT path, try(decode(content)) AS t FROM mitre_files
        WHERE regexp_matches(path, '^cves/[0-9]{4}/(.+/)?[^/]+\.json$'))
    WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
)
SELECT coalesce(json_extract_string(t, '$.cveMetadata.cveId'), 'Unknown CVE_ID') AS cve_id,
       MIN(path) AS path,
       COUNT(*) AS copies
FROM accepted
GROUP BY 1
