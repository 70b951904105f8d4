-- The flat post columns, unchanged by a format round trip.
SELECT id, created_at, text, lang, "user".screen_name AS screen_name, "user".location AS location FROM posts
