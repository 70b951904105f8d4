-- Post ids named by deletion notices.
WITH m0 AS MATERIALIZED (SELECT *, CASE WHEN coalesce(json_valid(value), false) THEN value END AS jv FROM feed_messages),
m AS MATERIALIZED (SELECT *, json_type(jv) AS t,
                   CASE WHEN json_type(jv) = 'OBJECT' THEN json_keys(jv) END AS keys,
                   coalesce(json_type(jv) = 'OBJECT' AND coalesce(json_type(jv, '$.id'), 'NULL') <> 'NULL', false) AS is_post
                   FROM m0),
k AS (SELECT *, CASE WHEN jv IS NULL THEN 'corrupt' WHEN is_post THEN 'post'
                     WHEN t = 'OBJECT' AND len(keys) = 1 AND keys[1] IN ('delete', 'limit', 'warning') THEN keys[1]
                     ELSE 'other' END AS kind FROM m),
n AS (SELECT TRY_CAST(json_extract_string(jv, '$.delete.status.id') AS BIGINT) AS id, seq FROM k WHERE kind = 'delete'),
p AS (SELECT TRY_CAST(json_extract_string(jv, '$.id') AS BIGINT) AS id, seq FROM k WHERE is_post),
pa AS (SELECT id, count(*) AS posts, min(seq) AS first_post_seq FROM p WHERE id IS NOT NULL GROUP BY id),
na AS (SELECT id, min(seq) AS first_notice_seq, max(seq) AS last_notice_seq FROM n WHERE id IS NOT NULL GROUP BY id)
SELECT id, posts, first_notice_seq, last_notice_seq > first_post_seq AS notice_after_post FROM pa JOIN na USING (id)
