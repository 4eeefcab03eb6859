-- The metric entry a record is scored with: first version list holding a Primary or Secondary entry,
-- within it the first Primary entry, else the first Secondary one.
WITH lists AS (
    SELECT landing_id, cve_id,
           CASE WHEN len(list_filter(metrics.cvssMetricV40, lambda x: x.type IN ('Primary', 'Secondary'))) > 0 THEN metrics.cvssMetricV40
                WHEN len(list_filter(metrics.cvssMetricV31, lambda x: x.type IN ('Primary', 'Secondary'))) > 0 THEN metrics.cvssMetricV31
                WHEN len(list_filter(metrics.cvssMetricV30, lambda x: x.type IN ('Primary', 'Secondary'))) > 0 THEN metrics.cvssMetricV30
                WHEN len(list_filter(metrics.cvssMetricV2, lambda x: x.type IN ('Primary', 'Secondary'))) > 0 THEN metrics.cvssMetricV2
           END AS chosen
    FROM nvd_records
),
picked AS (
    SELECT landing_id, cve_id,
           coalesce(list_filter(chosen, lambda x: x.type = 'Primary')[1], list_filter(chosen, lambda x: x.type = 'Secondary')[1]) AS m
    FROM lists
)
SELECT landing_id, cve_id, m.cvssData.version AS version, m.cvssData.vectorString AS vectorString, m.type AS metric_type
FROM picked
WHERE m IS NOT NULL
