-- Distinct posts rows and their copy counts.
WITH g AS (SELECT p AS r, count(*) AS copies FROM posts p GROUP BY p)
SELECT r.id AS id, r."user".id AS user_id, r."user".statuses_count AS statuses_count,
       r.repost_count AS repost_count, r.favorite_count AS favorite_count, copies
FROM g
