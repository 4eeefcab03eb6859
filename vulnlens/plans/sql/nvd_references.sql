-- URL -> tags with the later entry winning on a repeated url (NULL urls left out, NULL tags empty),
-- the patch flag (any tag upper-cases to PATCH, url or not) and whether any reference exists.
WITH refs AS (
    SELECT landing_id,
           CASE WHEN "references" IS NULL THEN [] ELSE "references" END AS rs
    FROM nvd_records
)
SELECT landing_id,
       map_from_entries(list_transform(
           list_distinct(list_transform(list_filter(rs, lambda r: r.url IS NOT NULL), lambda r: r.url)),
           lambda u: {'key': u, 'value': coalesce(list_filter(rs, lambda r: r.url = u)[-1].tags, CAST([] AS VARCHAR[]))}))
           AS reference_urls,
       coalesce(len(list_filter(rs,
           lambda r: len(list_filter(coalesce(r.tags, CAST([] AS VARCHAR[])), lambda t: upper(t) = 'PATCH')) > 0)) > 0, false)
           AS patch,
       coalesce(len(rs), 0) > 0 AS has_reference
FROM refs
