-- Record files under a four-digit year folder that are UTF-8 and exactly one JSON object.
SELECT path,
       CAST(regexp_extract(path, '^cves/([0-9]{4})/', 1) AS INTEGER) AS year,
       json_extract_string(t, '$.cveMetadata.cveId') AS cve_id,
       json_extract_string(t, '$.cveMetadata.state') AS state
FROM (
    SELECT path, try(decode(content)) AS t
    FROM mitre_files
    WHERE regexp_matches(path, '^cves/[0-9]{4}/(.+/)?[^/]+\.json$')
)
WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
