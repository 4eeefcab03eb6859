-- Watched ids (trimmed, upper-cased) with ransomware use, probability and whether a feed knows them.
WITH run AS (SELECT MAX(CAST(pulled_at AS DATE)) AS day FROM nvd_records),
ids AS (SELECT DISTINCT upper(regexp_replace(cve_text, '^\s+|\s+$', '', 'g')) AS CVE_ID FROM watchlist),
kev AS (
    SELECT cve_id, CAST(MAX(CASE WHEN known_ransomware_campaign_use = 'Known' THEN 1 ELSE 0 END) AS INTEGER) AS r
    FROM kev_entries GROUP BY cve_id
),
ep AS (SELECT cve, MAX(epss) AS e FROM epss_scores, run WHERE data_date = run.day GROUP BY cve)
SELECT ids.CVE_ID, kev.r AS Ransomware_Affiliation, ep.e AS EPSS, (kev.cve_id IS NOT NULL OR ep.cve IS NOT NULL) AS found
FROM ids LEFT JOIN kev ON kev.cve_id = ids.CVE_ID LEFT JOIN ep ON ep.cve = ids.CVE_ID
