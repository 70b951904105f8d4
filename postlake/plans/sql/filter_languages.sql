-- Posts tagged with a language of spec 1003.
SELECT p.id, p.lang FROM posts p, (SELECT coalesce(languages, ['en']) AS langs FROM capture_specs WHERE spec_id = 1003) s
WHERE list_contains(s.langs, p.lang)
