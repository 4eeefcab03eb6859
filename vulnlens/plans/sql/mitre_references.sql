-- Reference URLs of each accepted record file joined by '; ' in order; '' when none.
WITH accepted AS (
    SELECT path, t FROM (
        SELECT path, try(decode(content)) AS t FROM mitre_files
        WHERE regexp_matches(path, '^cves/[0-9]{4}/(.+/)?[^/]+\.json$'))
    WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
)
SELECT path,
       coalesce(array_to_string(list_filter(json_extract_string(t, '$.containers.cna.references[*].url'),
                                            lambda u: u IS NOT NULL), '; '), '') AS "references"
FROM accepted
