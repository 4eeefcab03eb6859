-- Product and '<version> (<status>)' list of the first affected entry, with the catalog's defaults.
WITH accepted AS (
    SELECT path, t FROM (
        SELECT path, try(decode(content)) AS t FROM mitre_files
        WHERE regexp_matches(path, '^cves/[0-9]{4}/(.+/)?[^/]+\.json$'))
    WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
),
first_affected AS (
    SELECT path, json_extract(t, '$.containers.cna.affected[0]') AS a FROM accepted
)
SELECT path,
       coalesce(json_extract_string(a, '$.product'), 'Unknown Product') AS product,
       CASE WHEN json_type(json_extract(a, '$.versions')) IS DISTINCT FROM 'ARRAY' THEN 'No versions available'
            ELSE array_to_string(list_transform(CAST(json_extract(a, '$.versions') AS JSON[]),
                     lambda v: coalesce(json_extract_string(v, '$.version'), 'Unspecified')
                               || ' (' || coalesce(json_extract_string(v, '$.status'), 'No status') || ')'), '; ')
       END AS versions
FROM first_affected
