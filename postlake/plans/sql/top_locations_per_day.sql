-- Per CreatedDate, the five locations with the most curated posts.
WITH c AS (SELECT DISTINCT * FROM posts),
d AS (SELECT CASE WHEN regexp_matches(created_at, '^[A-Za-z]{3} ') THEN CAST(timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')) AS DATE) END AS CreatedDate, "user".location AS location FROM c),
g AS (SELECT CreatedDate, location, count(*) AS posts FROM d
      WHERE CreatedDate IS NOT NULL AND location IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY CreatedDate ORDER BY posts DESC, location ASC) AS INTEGER) AS rank FROM g)
SELECT CreatedDate, location, posts, rank FROM r WHERE rank <= 5
