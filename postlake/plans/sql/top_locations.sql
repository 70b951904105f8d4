-- The five locations with the most curated posts.
WITH c AS (SELECT DISTINCT * FROM posts)
SELECT "user".location AS location, count(*) AS posts FROM c
WHERE "user".location IS NOT NULL GROUP BY 1 ORDER BY posts DESC, location ASC LIMIT 5
