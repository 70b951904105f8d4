-- Committed paths: commits, first commit, listed, changed after the first commit.
WITH f AS (SELECT * FROM raw_files WHERE NOT regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^[_.]')),
l AS (SELECT path, max(modified_at) AS mt FROM f GROUP BY path),
b AS (SELECT path, count(*) AS commits, min(committed_at) AS first_committed_at FROM bookmarks GROUP BY path)
SELECT b.path, b.commits, b.first_committed_at, l.mt IS NOT NULL AS listed,
       coalesce(l.mt > b.first_committed_at, false) AS changed_after_commit
FROM b LEFT JOIN l USING (path)
