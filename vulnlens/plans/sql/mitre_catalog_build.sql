-- The MITRE snapshot rows of the catalog build: every accepted record flattened, with its year folder.
WITH flat AS (
    SELECT * FROM (WITH accepted AS (
        SELECT path, t FROM (
            SELECT path, try(decode(content)) AS t FROM mitre_files
            WHERE regexp_matches(path, '^cves/[0-9]{4}/(.+/)?[^/]+\.json$'))
        WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
    ),
    parts AS (
        SELECT path, t,
               json_extract(t, '$.containers.cna.affected[0]') AS a,
               json_extract_string(t, '$.containers.cna.references[*].url') AS urls,
               list_filter(CAST(json_extract(t, '$.containers.cna.metrics') AS JSON[]),
                   lambda m: json_extract(m, '$.cvssV4_0') IS NOT NULL OR json_extract(m, '$.cvssV3_1') IS NOT NULL
                             OR json_extract(m, '$.cvssV3_0') IS NOT NULL OR json_extract(m, '$.cvssV2_0') IS NOT NULL)[1] AS m
        FROM accepted
    ),
    chosen AS (
        SELECT *, coalesce(json_extract(m, '$.cvssV4_0'), json_extract(m, '$.cvssV3_1'),
                           json_extract(m, '$.cvssV3_0'), json_extract(m, '$.cvssV2_0')) AS c
        FROM parts
    )
    SELECT path,
           coalesce(json_extract_string(t, '$.cveMetadata.cveId'), 'Unknown CVE_ID') AS Mitre_CVE_ID,
           coalesce(json_extract_string(t, '$.cveMetadata.datePublished'), 'Unknown Date Published') AS Mitre_Date_Published,
           coalesce(json_extract_string(t, '$.cveMetadata.dateUpdated'), 'Unknown Date Updated') AS Mitre_Date_Updated,
           coalesce(json_extract_string(t, '$.containers.cna.descriptions[0].value'), '') AS Mitre_Description,
           coalesce(json_extract_string(t, '$.containers.cna.problemTypes[0].descriptions[0].description'), '')
               AS Mitre_Problem_Description,
           coalesce(array_to_string(list_filter(urls, lambda u: u IS NOT NULL), '; '), '') AS Mitre_References,
           coalesce(json_extract_string(t, '$.cveMetadata.assignerShortName'), 'Unknown Assigner Org') AS Mitre_Assigner_Org,
           coalesce(json_extract_string(a, '$.product'), 'Unknown Product') AS Mitre_Impacted_Product,
           CASE WHEN json_type(json_extract(a, '$.versions')) IS DISTINCT FROM 'ARRAY' THEN 'No versions available'
                ELSE array_to_string(list_transform(CAST(json_extract(a, '$.versions') AS JSON[]),
                         lambda v: coalesce(json_extract_string(v, '$.version'), 'Unspecified')
                                   || ' (' || coalesce(json_extract_string(v, '$.status'), 'No status') || ')'), '; ')
           END AS Mitre_Impacted_Product_Versions,
           coalesce(json_extract_string(t, '$.cveMetadata.state'), '') AS Mitre_Report_State,
           coalesce(len(list_filter(urls,
               lambda u: u IS NOT NULL AND contains(u, 'packetstorm') AND (contains(u, 'exploit') OR contains(u, '/files/'))
                         AND NOT contains(u, 'advisories'))) > 0, false) AS Mitre_PacketStorm,
           json_extract_string(c, '$.version') AS Mitre_version,
           json_extract_string(c, '$.vectorString') AS Mitre_vectorString
    FROM chosen
    )
)
SELECT path, CAST(regexp_extract(path, '^cves/([0-9]{4})/', 1) AS INTEGER) AS year, Mitre_CVE_ID, Mitre_Report_State,
       Mitre_Date_Published, Mitre_Date_Updated, Mitre_Description, Mitre_References, Mitre_PacketStorm,
       Mitre_version, Mitre_vectorString
FROM flat
