-- Every feed message with its kind and, for posts, typed post fields.
WITH m0 AS MATERIALIZED (SELECT *, CASE WHEN coalesce(json_valid(value), false) THEN value END AS jv FROM feed_messages),
m AS MATERIALIZED (SELECT *, json_type(jv) AS t,
                   CASE WHEN json_type(jv) = 'OBJECT' THEN json_keys(jv) END AS keys,
                   coalesce(json_type(jv) = 'OBJECT' AND coalesce(json_type(jv, '$.id'), 'NULL') <> 'NULL', false) AS is_post
                   FROM m0),
k AS (SELECT *, CASE WHEN jv IS NULL THEN 'corrupt' WHEN is_post THEN 'post'
                     WHEN t = 'OBJECT' AND len(keys) = 1 AND keys[1] IN ('delete', 'limit', 'warning') THEN keys[1]
                     ELSE 'other' END AS kind FROM m)
SELECT seq, value, kind,
       CASE WHEN is_post THEN TRY_CAST(json_extract_string(jv, '$.id') AS BIGINT) END AS id,
       CASE WHEN is_post THEN json_extract_string(jv, '$.created_at') END AS created_at,
       CASE WHEN is_post THEN json_extract_string(jv, '$.text') END AS text,
       CASE WHEN is_post THEN json_extract_string(jv, '$.lang') END AS lang,
       CASE WHEN is_post THEN TRY_CAST(json_extract_string(jv, '$.user.id') AS BIGINT) END AS user_id,
       CASE WHEN is_post THEN json_extract_string(jv, '$.user.screen_name') END AS screen_name,
       CASE WHEN is_post THEN json_extract_string(jv, '$.user.location') END AS location
FROM k
