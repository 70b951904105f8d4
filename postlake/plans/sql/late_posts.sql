-- Post deliveries created on an earlier UTC day than they arrived.
WITH m0 AS MATERIALIZED (SELECT *, CASE WHEN coalesce(json_valid(value), false) THEN value END AS jv FROM feed_messages),
m AS MATERIALIZED (SELECT *, json_type(jv) AS t,
                   CASE WHEN json_type(jv) = 'OBJECT' THEN json_keys(jv) END AS keys,
                   coalesce(json_type(jv) = 'OBJECT' AND coalesce(json_type(jv, '$.id'), 'NULL') <> 'NULL', false) AS is_post
                   FROM m0),
k AS (SELECT *, CASE WHEN jv IS NULL THEN 'corrupt' WHEN is_post THEN 'post'
                     WHEN t = 'OBJECT' AND len(keys) = 1 AND keys[1] IN ('delete', 'limit', 'warning') THEN keys[1]
                     ELSE 'other' END AS kind FROM m),
p AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date,
             CASE WHEN regexp_matches(json_extract_string(jv, '$.created_at'), '^[A-Za-z]{3} ') THEN CAST(timezone('UTC', try_strptime(substr(json_extract_string(jv, '$.created_at'), 5), '%b %d %H:%M:%S %z %Y')) AS DATE) END AS created_date FROM k WHERE is_post)
SELECT received_date, created_date, count(*) AS posts, CAST(received_date - created_date AS INTEGER) AS days_late
FROM p WHERE created_date < received_date GROUP BY 1, 2
