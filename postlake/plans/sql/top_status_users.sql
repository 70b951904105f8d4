-- Authors by their highest status count; screen name of that row (smallest on ties).
WITH c AS (SELECT DISTINCT * FROM posts),
u AS (SELECT "user".id AS user_id, "user".statuses_count AS sc, "user".screen_name AS sn FROM c
      WHERE "user".id IS NOT NULL AND "user".statuses_count IS NOT NULL),
m AS (SELECT user_id, max(sc) AS sc FROM u GROUP BY 1),
b AS (SELECT m.user_id, m.sc, min(u.sn) AS sn FROM m JOIN u ON u.user_id = m.user_id AND u.sc = m.sc GROUP BY 1, 2)
SELECT user_id, sn AS screen_name, sc AS statuses_count FROM b
ORDER BY statuses_count DESC, screen_name ASC NULLS LAST, user_id ASC LIMIT 5
