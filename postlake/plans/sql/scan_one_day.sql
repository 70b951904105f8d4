-- Curated rows of 2024-03-14.
WITH c AS (SELECT DISTINCT * FROM posts),
d AS (SELECT *, CASE WHEN regexp_matches(created_at, '^[A-Za-z]{3} ') THEN CAST(timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')) AS DATE) END AS CreatedDate FROM c)
SELECT id, CreatedDate, created_at, "user".id AS user_id, "user".screen_name AS screen_name,
       "user".statuses_count AS statuses_count, repost_count
FROM d WHERE CreatedDate = DATE '2024-03-14'
