-- Curated posts ranked by author status count (desc), screen name, id; first five.
SELECT "user".screen_name AS screen_name, "user".statuses_count AS statuses_count, id
FROM (SELECT DISTINCT * FROM posts)
ORDER BY statuses_count DESC NULLS LAST, screen_name ASC NULLS LAST, id ASC NULLS LAST
LIMIT 5
