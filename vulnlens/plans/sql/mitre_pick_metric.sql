-- The CVSS object of the first metrics element holding any version; v4.0, 3.1, 3.0, 2.0 within it.
WITH accepted AS (
    SELECT path, t FROM (
        SELECT path, try(decode(content)) AS t FROM mitre_files
        WHERE regexp_matches(path, '^cves/[0-9]{4}/(.+/)?[^/]+\.json$'))
    WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
),
first_element AS (
    SELECT path, t,
           list_filter(CAST(json_extract(t, '$.containers.cna.metrics') AS JSON[]),
               lambda m: json_extract(m, '$.cvssV4_0') IS NOT NULL OR json_extract(m, '$.cvssV3_1') IS NOT NULL
                         OR json_extract(m, '$.cvssV3_0') IS NOT NULL OR json_extract(m, '$.cvssV2_0') IS NOT NULL)[1] AS m
    FROM accepted
),
chosen AS (
    SELECT path, t, coalesce(json_extract(m, '$.cvssV4_0'), json_extract(m, '$.cvssV3_1'),
                             json_extract(m, '$.cvssV3_0'), json_extract(m, '$.cvssV2_0')) AS c
    FROM first_element
)
SELECT path,
       json_extract_string(t, '$.cveMetadata.cveId') AS cve_id,
       json_extract_string(c, '$.version') AS version,
       json_extract_string(c, '$.vectorString') AS vectorString
FROM chosen
