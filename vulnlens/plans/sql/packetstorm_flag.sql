-- Some single reference URL names packetstorm and exploit or /files/, and not advisories.
WITH accepted AS (
    SELECT path, t FROM (
        SELECT path, try(decode(content)) AS t FROM mitre_files
        WHERE regexp_matches(path, '^cves/[0-9]{4}/(.+/)?[^/]+\.json$'))
    WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
)
SELECT path,
       coalesce(len(list_filter(json_extract_string(t, '$.containers.cna.references[*].url'),
           lambda u: u IS NOT NULL AND contains(u, 'packetstorm') AND (contains(u, 'exploit') OR contains(u, '/files/'))
                     AND NOT contains(u, 'advisories'))) > 0, false) AS PacketStorm
FROM accepted
