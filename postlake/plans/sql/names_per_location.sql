-- Distinct display names for the first ten locations in code-point order.
WITH c AS (SELECT DISTINCT * FROM posts)
SELECT "user".location AS location, count(DISTINCT "user".name) AS names FROM c
WHERE "user".location IS NOT NULL GROUP BY 1 ORDER BY location LIMIT 10
