-- Value of the first description whose lang is exactly 'en'.
SELECT landing_id, cve_id, coalesce(list_filter(descriptions, lambda d: d.lang = 'en')[1].value, '') AS description
FROM nvd_records
