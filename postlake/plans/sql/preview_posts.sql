-- First five curated rows by id, statuses, reposts, favorites (nulls last).
SELECT id, created_at, "user".screen_name AS screen_name, "user".statuses_count AS statuses_count,
       repost_count, favorite_count
FROM (SELECT DISTINCT * FROM posts)
ORDER BY id ASC NULLS LAST, statuses_count ASC NULLS LAST, repost_count ASC NULLS LAST,
         favorite_count ASC NULLS LAST
LIMIT 5
