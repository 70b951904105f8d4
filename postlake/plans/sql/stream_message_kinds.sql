-- Messages per UTC arrival hour and kind.
WITH m0 AS MATERIALIZED (SELECT *, CASE WHEN coalesce(json_valid(value), false) THEN value END AS jv FROM feed_messages),
m AS MATERIALIZED (SELECT *, json_type(jv) AS t,
                   CASE WHEN json_type(jv) = 'OBJECT' THEN json_keys(jv) END AS keys,
                   coalesce(json_type(jv) = 'OBJECT' AND coalesce(json_type(jv, '$.id'), 'NULL') <> 'NULL', false) AS is_post
                   FROM m0),
k AS (SELECT *, CASE WHEN jv IS NULL THEN 'corrupt' WHEN is_post THEN 'post'
                     WHEN t = 'OBJECT' AND len(keys) = 1 AND keys[1] IN ('delete', 'limit', 'warning') THEN keys[1]
                     ELSE 'other' END AS kind FROM m)
SELECT date_trunc('hour', timezone('UTC', received_at)) AS hour, kind, count(*) AS messages FROM k GROUP BY 1, 2
