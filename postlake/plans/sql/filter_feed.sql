-- Spec 1002: (keyword or box) and language.
WITH s AS (SELECT list_transform(list_filter(string_split_regex(coalesce(terms, ''), '\s+'), lambda x: x <> ''), lambda x: regexp_replace(lower(x), '^[#@]', '')) AS terms, coalesce(languages, ['en']) AS langs FROM capture_specs WHERE spec_id = 1002),
b AS (SELECT unnest(boxes) AS x FROM capture_specs WHERE spec_id = 1002),
bb AS (SELECT x.west AS west, x.south AS south, x.east AS east, x.north AS north FROM b)
SELECT p.id, p.lang FROM posts p, s
WHERE (coalesce(len(list_intersect(regexp_split_to_array(lower(p.text), '[^\p{L}\p{M}\p{N}_]+'), s.terms)) > 0, false) OR EXISTS (SELECT 1 FROM bb x WHERE CASE WHEN p.coordinates IS NOT NULL THEN coalesce(p.coordinates.lon BETWEEN x.west AND x.east AND p.coordinates.lat BETWEEN x.south AND x.north, false) ELSE coalesce(p.place.west <= x.east AND p.place.east >= x.west AND p.place.south <= x.north AND p.place.north >= x.south, false) END))
  AND list_contains(s.langs, p.lang)
