-- Known-exploited ids: ransomware flag when some row says exactly 'Known'; catalog date.
SELECT cve_id AS CVE_ID,
       CAST(1 AS INTEGER) AS KEV,
       CAST(MAX(CASE WHEN known_ransomware_campaign_use = 'Known' THEN 1 ELSE 0 END) AS INTEGER) AS Ransomware_Affiliation,
       MAX(TRY_CAST(replace(catalog_version, '.', '-') AS DATE)) AS data_date
FROM kev_entries
GROUP BY cve_id
