-- The flat NVD catalog row of every record with a usable metric (see nvd_pick_metric.sql).
WITH lists AS (
    SELECT n.*,
           CASE WHEN "references" IS NULL THEN [] ELSE "references" END AS rs,
           CASE WHEN len(list_filter(metrics.cvssMetricV40, lambda x: x.type IN ('Primary', 'Secondary'))) > 0 THEN metrics.cvssMetricV40
                WHEN len(list_filter(metrics.cvssMetricV31, lambda x: x.type IN ('Primary', 'Secondary'))) > 0 THEN metrics.cvssMetricV31
                WHEN len(list_filter(metrics.cvssMetricV30, lambda x: x.type IN ('Primary', 'Secondary'))) > 0 THEN metrics.cvssMetricV30
                WHEN len(list_filter(metrics.cvssMetricV2, lambda x: x.type IN ('Primary', 'Secondary'))) > 0 THEN metrics.cvssMetricV2
           END AS chosen
    FROM nvd_records n
),
picked AS (
    SELECT *, coalesce(list_filter(chosen, lambda x: x.type = 'Primary')[1],
                       list_filter(chosen, lambda x: x.type = 'Secondary')[1]) AS m
    FROM lists
)
SELECT landing_id,
       coalesce(cve_id, '') AS NVD_CVE_ID,
       coalesce(source_identifier, '') AS NVD_Source_Identifier,
       coalesce(published, '') AS NVD_Date_Published,
       coalesce(last_modified, '') AS NVD_Date_Updated,
       coalesce(vuln_status, '') AS NVD_Vulnerability_Status,
       coalesce(list_filter(descriptions, lambda d: d.lang = 'en')[1].value, '') AS NVD_Description,
       map_from_entries(list_transform(
           list_distinct(list_transform(list_filter(rs, lambda r: r.url IS NOT NULL), lambda r: r.url)),
           lambda u: {'key': u, 'value': coalesce(list_filter(rs, lambda r: r.url = u)[-1].tags, CAST([] AS VARCHAR[]))}))
           AS NVD_Reference_Urls,
       configurations AS NVD_CPEs,
       CASE WHEN weaknesses IS NULL THEN CAST([] AS VARCHAR[])
            ELSE coalesce(flatten(list_transform(weaknesses,
                     lambda w: CASE WHEN w.description IS NULL THEN CAST([] AS VARCHAR[])
                                    ELSE list_transform(list_filter(w.description, lambda d: d.value IS NOT NULL),
                                                        lambda d: d.value) END)),
                          CAST([] AS VARCHAR[])) END AS NVD_CWEs,
       coalesce(len(list_filter(rs,
           lambda r: len(list_filter(coalesce(r.tags, CAST([] AS VARCHAR[])), lambda t: upper(t) = 'PATCH')) > 0)) > 0, false)
           AS NVD_Patch,
       coalesce(len(rs), 0) > 0 AS NVD_has_reference,
       m.cvssData.version AS NVD_version,
       m.cvssData.vectorString AS NVD_vectorString
FROM picked
WHERE m IS NOT NULL
