-- Curated posts per CreatedDate and lang between 2024-03-10 and 2024-03-16.
WITH c AS (SELECT DISTINCT * FROM posts), d AS (SELECT CASE WHEN regexp_matches(created_at, '^[A-Za-z]{3} ') THEN CAST(timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')) AS DATE) END AS CreatedDate, lang FROM c)
SELECT CreatedDate, lang, count(*) AS posts FROM d
WHERE CreatedDate BETWEEN DATE '2024-03-10' AND DATE '2024-03-16' GROUP BY 1, 2
