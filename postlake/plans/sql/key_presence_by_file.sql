-- Per raw file and top-level key of its posts: present, non-null, posts.
WITH m0 AS MATERIALIZED (SELECT *, CASE WHEN coalesce(json_valid(value), false) THEN value END AS jv FROM feed_messages),
m AS MATERIALIZED (SELECT *, json_type(jv) AS t,
                   CASE WHEN json_type(jv) = 'OBJECT' THEN json_keys(jv) END AS keys,
                   coalesce(json_type(jv) = 'OBJECT' AND coalesce(json_type(jv, '$.id'), 'NULL') <> 'NULL', false) AS is_post
                   FROM m0),
k AS (SELECT *, CASE WHEN jv IS NULL THEN 'corrupt' WHEN is_post THEN 'post'
                     WHEN t = 'OBJECT' AND len(keys) = 1 AND keys[1] IN ('delete', 'limit', 'warning') THEN keys[1]
                     ELSE 'other' END AS kind FROM m),
p AS (SELECT path, jv, keys FROM k WHERE is_post),
kp AS (SELECT path, unnest(list_distinct(keys)) AS key, jv FROM p),
per AS (SELECT path, key, count(*) AS present,
               count(*) FILTER (WHERE json_type(jv, '$."' || key || '"') <> 'NULL') AS non_null FROM kp GROUP BY 1, 2),
pp AS (SELECT path, count(*) AS posts FROM p GROUP BY 1)
SELECT path, key, present, non_null, posts FROM per JOIN pp USING (path)
