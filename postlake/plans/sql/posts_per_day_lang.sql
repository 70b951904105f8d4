-- Curated posts per CreatedDate and lang.
WITH c AS (SELECT DISTINCT * FROM posts)
SELECT CASE WHEN regexp_matches(created_at, '^[A-Za-z]{3} ') THEN CAST(timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')) AS DATE) END AS CreatedDate, lang, count(*) AS posts FROM c GROUP BY 1, 2
