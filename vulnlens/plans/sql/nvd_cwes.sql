-- Every weaknesses[].description[].value in order, duplicates kept; empty when none.
SELECT landing_id,
       CASE WHEN weaknesses IS NULL THEN CAST([] AS VARCHAR[])
            ELSE coalesce(flatten(list_transform(weaknesses,
                     lambda w: CASE WHEN w.description IS NULL THEN CAST([] AS VARCHAR[])
                                    ELSE list_transform(list_filter(w.description, lambda d: d.value IS NOT NULL),
                                                        lambda d: d.value) END)),
                          CAST([] AS VARCHAR[])) END AS cwes
FROM nvd_records
