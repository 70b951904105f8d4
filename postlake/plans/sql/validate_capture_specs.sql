-- Validity and sorted problem codes of every capture spec.
WITH s0 AS (SELECT *, list_filter(string_split_regex(coalesce(terms, ''), '\s+'), lambda x: x <> '') AS raw_terms FROM capture_specs),
s1 AS (SELECT *, list_transform(raw_terms, lambda x: regexp_replace(lower(x), '^[#@]', '')) AS norm FROM s0),
s2 AS (SELECT *,
         len(raw_terms) = 0 AND coalesce(len(boxes), 0) = 0 AS no_filter,
         len(list_filter(norm, lambda x: NOT regexp_full_match(x, '[\p{L}\p{M}\p{N}_]+'))) > 0 AS bad_term,
         coalesce(len(list_filter(boxes, lambda b: NOT coalesce(b.west >= -180 AND b.west <= b.east AND b.east <= 180
                  AND b.south >= -90 AND b.south <= b.north AND b.north <= 90, false))) > 0, false) AS bad_box,
         coalesce(size, 100) < 1 AS bad_size FROM s1),
vs AS (SELECT spec_id, norm, coalesce(boxes, []) AS boxes, coalesce(languages, ['en']) AS langs,
              coalesce(size, 100) AS eff_size, active FROM s2
       WHERE NOT (no_filter OR bad_term OR bad_box OR bad_size))
SELECT spec_id, NOT (no_filter OR bad_term OR bad_box OR bad_size) AS valid,
       list_filter([CASE WHEN bad_box THEN 'bad_box' END, CASE WHEN bad_size THEN 'bad_size' END,
                    CASE WHEN bad_term THEN 'bad_term' END, CASE WHEN no_filter THEN 'no_filter' END],
                   lambda x: x IS NOT NULL) AS problems
FROM s2
