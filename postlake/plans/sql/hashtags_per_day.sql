-- Curated posts per CreatedDate and lower-cased hashtag (once per post).
WITH c AS (SELECT DISTINCT * FROM posts),
t AS (SELECT CASE WHEN regexp_matches(created_at, '^[A-Za-z]{3} ') THEN CAST(timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')) AS DATE) END AS CreatedDate,
             list_distinct(list_transform(list_filter(entities.hashtags, lambda h: h IS NOT NULL AND h.text IS NOT NULL),
                                          lambda h: lower(h.text))) AS tags
      FROM c)
SELECT CreatedDate, hashtag, count(*) AS posts FROM (SELECT CreatedDate, unnest(tags) AS hashtag FROM t) GROUP BY 1, 2
