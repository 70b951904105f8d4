-- Each valid active spec takes its first size matching messages in seq order.
WITH m0 AS MATERIALIZED (SELECT *, CASE WHEN coalesce(json_valid(value), false) THEN value END AS jv FROM feed_messages),
m AS MATERIALIZED (SELECT *, json_type(jv) AS t,
                   CASE WHEN json_type(jv) = 'OBJECT' THEN json_keys(jv) END AS keys,
                   coalesce(json_type(jv) = 'OBJECT' AND coalesce(json_type(jv, '$.id'), 'NULL') <> 'NULL', false) AS is_post
                   FROM m0),
k AS (SELECT *, CASE WHEN jv IS NULL THEN 'corrupt' WHEN is_post THEN 'post'
                     WHEN t = 'OBJECT' AND len(keys) = 1 AND keys[1] IN ('delete', 'limit', 'warning') THEN keys[1]
                     ELSE 'other' END AS kind FROM m), s0 AS (SELECT *, list_filter(string_split_regex(coalesce(terms, ''), '\s+'), lambda x: x <> '') AS raw_terms FROM capture_specs),
s1 AS (SELECT *, list_transform(raw_terms, lambda x: regexp_replace(lower(x), '^[#@]', '')) AS norm FROM s0),
s2 AS (SELECT *,
         len(raw_terms) = 0 AND coalesce(len(boxes), 0) = 0 AS no_filter,
         len(list_filter(norm, lambda x: NOT regexp_full_match(x, '[\p{L}\p{M}\p{N}_]+'))) > 0 AS bad_term,
         coalesce(len(list_filter(boxes, lambda b: NOT coalesce(b.west >= -180 AND b.west <= b.east AND b.east <= 180
                  AND b.south >= -90 AND b.south <= b.north AND b.north <= 90, false))) > 0, false) AS bad_box,
         coalesce(size, 100) < 1 AS bad_size FROM s1),
vs AS (SELECT spec_id, norm, coalesce(boxes, []) AS boxes, coalesce(languages, ['en']) AS langs,
              coalesce(size, 100) AS eff_size, active FROM s2
       WHERE NOT (no_filter OR bad_term OR bad_box OR bad_size)), fp AS MATERIALIZED (SELECT seq, received_at, value, TRY_CAST(json_extract_string(jv, '$.id') AS BIGINT) AS id,
         json_extract_string(jv, '$.lang') AS lang,
         regexp_split_to_array(lower(json_extract_string(jv, '$.text')), '[^\p{L}\p{M}\p{N}_]+') AS tokens,
         json_type(jv, '$.coordinates') = 'OBJECT' AS has_pt,
         TRY_CAST(json_extract_string(jv, '$.coordinates.lon') AS DOUBLE) AS lon,
         TRY_CAST(json_extract_string(jv, '$.coordinates.lat') AS DOUBLE) AS lat,
         json_type(jv, '$.place') = 'OBJECT' AS has_place,
         TRY_CAST(json_extract_string(jv, '$.place.west') AS DOUBLE) AS pw,
         TRY_CAST(json_extract_string(jv, '$.place.south') AS DOUBLE) AS ps,
         TRY_CAST(json_extract_string(jv, '$.place.east') AS DOUBLE) AS pe,
         TRY_CAST(json_extract_string(jv, '$.place.north') AS DOUBLE) AS pn
       FROM k WHERE is_post),
hits AS (SELECT vs.spec_id, fp.seq, vs.eff_size,
                row_number() OVER (PARTITION BY vs.spec_id ORDER BY fp.seq) AS position
         FROM fp, vs WHERE vs.active AND (coalesce(len(list_intersect(fp.tokens, vs.norm)) > 0, false)
        OR len(list_filter(vs.boxes, lambda b: CASE WHEN coalesce(fp.has_pt, false)
              THEN coalesce(fp.lon BETWEEN b.west AND b.east AND fp.lat BETWEEN b.south AND b.north, false)
              WHEN coalesce(fp.has_place, false)
              THEN coalesce(fp.pw <= b.east AND fp.pe >= b.west AND fp.ps <= b.north AND fp.pn >= b.south, false)
              ELSE false END)) > 0)
       AND coalesce(list_contains(vs.langs, fp.lang), false))
SELECT spec_id, seq, CAST(position AS INTEGER) AS position FROM hits WHERE position <= eff_size
