-- Per author: curated posts, distinct ids, highest status count, active days.
WITH c AS (SELECT DISTINCT * FROM posts)
SELECT "user".id AS user_id, count(*) AS posts, count(DISTINCT id) AS post_ids,
       max("user".statuses_count) AS max_statuses, count(DISTINCT CASE WHEN regexp_matches(created_at, '^[A-Za-z]{3} ') THEN CAST(timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')) AS DATE) END) AS active_days
FROM c WHERE "user".id IS NOT NULL GROUP BY 1
