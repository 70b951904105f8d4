-- Every posts row with CreatedDate, as written and read back.
SELECT id, CASE WHEN regexp_matches(created_at, '^[A-Za-z]{3} ') THEN CAST(timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')) AS DATE) END AS CreatedDate, lang, "user".id AS user_id, repost_count FROM posts
