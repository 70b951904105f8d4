-- One column per leaf of user, one row per post.
SELECT id AS post_id, "user".id AS id, "user".name AS name, "user".screen_name AS screen_name,
       "user".location AS location, "user".description AS description, "user".verified AS verified,
       "user".followers_count AS followers_count, "user".statuses_count AS statuses_count,
       "user".created_at AS created_at, "user".following AS following,
       "user".profile.lang AS profile_lang, "user".profile.color AS profile_color
FROM posts
