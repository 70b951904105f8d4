-- For every day, the five hashtags with the greatest rise over the seven days before.
WITH c AS (SELECT DISTINCT * FROM posts),
t AS (SELECT CASE WHEN regexp_matches(created_at, '^[A-Za-z]{3} ') THEN CAST(timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')) AS DATE) END AS CreatedDate,
             list_distinct(list_transform(list_filter(entities.hashtags, lambda h: h IS NOT NULL AND h.text IS NOT NULL),
                                          lambda h: lower(h.text))) AS tags
      FROM c),
d AS (SELECT CreatedDate, hashtag, count(*) AS posts FROM (SELECT CreatedDate, unnest(tags) AS hashtag FROM t)
      WHERE CreatedDate IS NOT NULL GROUP BY 1, 2),
w AS (SELECT a.CreatedDate, a.hashtag, a.posts, CAST(coalesce(sum(b.posts), 0) AS BIGINT) AS week_before
      FROM d a LEFT JOIN d b ON a.hashtag = b.hashtag AND b.CreatedDate BETWEEN a.CreatedDate - 7 AND a.CreatedDate - 1
      GROUP BY 1, 2, 3)
SELECT CreatedDate, hashtag, posts, week_before,
       CAST(row_number() OVER (PARTITION BY CreatedDate ORDER BY 7 * posts - week_before DESC, hashtag) AS INTEGER) AS rank
FROM w WHERE 7 * posts > week_before QUALIFY rank <= 5
