-- unlisted, rewritten or empty raw data files.
WITH f AS (SELECT * FROM raw_files WHERE NOT regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^[_.]')),
g AS (SELECT path, count(DISTINCT modified_at) AS mt FROM f GROUP BY path),
m AS (SELECT DISTINCT path FROM feed_messages)
SELECT path, 'unlisted' AS problem FROM m
WHERE path NOT IN (SELECT path FROM raw_files) AND NOT regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^[_.]')
UNION ALL
SELECT path, CASE WHEN mt > 1 THEN 'rewritten' ELSE 'empty' END AS problem FROM g
WHERE mt > 1 OR path NOT IN (SELECT path FROM m)
