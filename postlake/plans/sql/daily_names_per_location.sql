-- Distinct names per location on 2024-03-14, first ten locations.
WITH c AS (SELECT DISTINCT * FROM posts),
d AS (SELECT * FROM c WHERE CASE WHEN regexp_matches(created_at, '^[A-Za-z]{3} ') THEN CAST(timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')) AS DATE) END = DATE '2024-03-14')
SELECT "user".location AS location, count(DISTINCT "user".name) AS names FROM d
WHERE "user".location IS NOT NULL GROUP BY 1 ORDER BY location LIMIT 10
