-- Rows per CreatedDate partition; place only for days from 2024-03-16 on (and null days).
WITH c AS (SELECT DISTINCT * FROM posts), d AS (SELECT CASE WHEN regexp_matches(created_at, '^[A-Za-z]{3} ') THEN CAST(timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')) AS DATE) END AS CreatedDate, place FROM c)
SELECT CreatedDate, count(*) AS posts,
       count(CASE WHEN CreatedDate IS NULL OR CreatedDate >= DATE '2024-03-16' THEN place END) AS with_place
FROM d GROUP BY 1
