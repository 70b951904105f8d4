-- For every valid spec, the ten untracked words that its matching posts use most beyond their share.
WITH s0 AS (SELECT *, list_filter(string_split_regex(coalesce(terms, ''), '\s+'), lambda x: x <> '') AS raw_terms FROM capture_specs),
s1 AS (SELECT *, list_transform(raw_terms, lambda x: regexp_replace(lower(x), '^[#@]', '')) AS norm FROM s0),
vs AS (SELECT spec_id, norm, coalesce(boxes, []) AS boxes, coalesce(languages, ['en']) AS langs FROM s1
       WHERE NOT (len(raw_terms) = 0 AND coalesce(len(boxes), 0) = 0) AND coalesce(size, 100) >= 1
         AND len(list_filter(norm, lambda x: NOT regexp_full_match(x, '[\p{L}\p{M}\p{N}_]+'))) = 0
         AND coalesce(len(list_filter(boxes, lambda b: NOT coalesce(b.west >= -180 AND b.west <= b.east AND b.east <= 180
                      AND b.south >= -90 AND b.south <= b.north AND b.north <= 90, false))), 0) = 0),
c AS MATERIALIZED (SELECT coordinates, place, lang, list_filter(list_distinct(regexp_split_to_array(lower(text), '[^\p{L}\p{M}\p{N}_]+')), lambda w: w <> '') AS words
      FROM (SELECT DISTINCT * FROM posts)),
b AS MATERIALIZED (SELECT vs.spec_id, vs.norm, c.words,
             coalesce(len(list_intersect(c.words, vs.norm)) > 0, false)
             OR len(list_filter(vs.boxes, lambda b: CASE WHEN c.coordinates IS NOT NULL
                   THEN coalesce(c.coordinates.lon BETWEEN b.west AND b.east AND c.coordinates.lat BETWEEN b.south AND b.north, false)
                   ELSE coalesce(c.place.west <= b.east AND c.place.east >= b.west AND c.place.south <= b.north AND c.place.north >= b.south, false) END)) > 0 AS hit
      FROM c JOIN vs ON list_contains(vs.langs, c.lang)),
n AS (SELECT spec_id, count(*) AS base, count(*) FILTER (hit) AS hits FROM b GROUP BY 1),
w AS (SELECT spec_id, word, count(*) FILTER (hit) AS matched, count(*) AS total
      FROM (SELECT spec_id, norm, hit, unnest(words) AS word FROM b) WHERE NOT list_contains(norm, word) GROUP BY 1, 2)
SELECT spec_id, word, CAST(row_number() OVER (PARTITION BY spec_id ORDER BY matched * base - total * hits DESC, word) AS INTEGER) AS rank,
       matched, total, (matched * base - total * hits) / base AS surplus
FROM w JOIN n USING (spec_id) WHERE matched * base > total * hits QUALIFY rank <= 10
