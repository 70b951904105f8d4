-- The latest delivered version (greatest seq) of every post id.
WITH m0 AS MATERIALIZED (SELECT *, CASE WHEN coalesce(json_valid(value), false) THEN value END AS jv FROM feed_messages),
m AS MATERIALIZED (SELECT *, json_type(jv) AS t,
                   CASE WHEN json_type(jv) = 'OBJECT' THEN json_keys(jv) END AS keys,
                   coalesce(json_type(jv) = 'OBJECT' AND coalesce(json_type(jv, '$.id'), 'NULL') <> 'NULL', false) AS is_post
                   FROM m0),
k AS (SELECT *, CASE WHEN jv IS NULL THEN 'corrupt' WHEN is_post THEN 'post'
                     WHEN t = 'OBJECT' AND len(keys) = 1 AND keys[1] IN ('delete', 'limit', 'warning') THEN keys[1]
                     ELSE 'other' END AS kind FROM m),
p AS (SELECT TRY_CAST(json_extract_string(jv, '$.id') AS BIGINT) AS id, seq, received_at,
             TRY_CAST(json_extract_string(jv, '$.repost_count') AS BIGINT) AS repost_count,
             TRY_CAST(json_extract_string(jv, '$.favorite_count') AS BIGINT) AS favorite_count,
             TRY_CAST(json_extract_string(jv, '$.user.statuses_count') AS BIGINT) AS statuses_count
      FROM k WHERE is_post),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM p)
SELECT id, seq, repost_count, favorite_count, statuses_count, received_at FROM r WHERE rn = 1
