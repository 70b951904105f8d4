-- Posts of 2024-03-14 ranked by author status count.
WITH c AS (SELECT DISTINCT * FROM posts),
d AS (SELECT * FROM c WHERE CASE WHEN regexp_matches(created_at, '^[A-Za-z]{3} ') THEN CAST(timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')) AS DATE) END = DATE '2024-03-14')
SELECT "user".screen_name AS screen_name, "user".statuses_count AS statuses_count, id FROM d
ORDER BY statuses_count DESC NULLS LAST, screen_name ASC NULLS LAST, id ASC NULLS LAST LIMIT 5
