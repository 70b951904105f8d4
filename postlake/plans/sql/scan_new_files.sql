-- Listed data files that no bookmark holds, from their latest listing.
WITH f AS (SELECT * FROM raw_files WHERE NOT regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^[_.]')),
l AS (SELECT path, size_bytes, modified_at FROM
      (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS rn FROM f) WHERE rn = 1),
m AS (SELECT path, count(*) AS n FROM feed_messages GROUP BY path)
SELECT l.path, l.size_bytes, l.modified_at, coalesce(m.n, 0) AS messages
FROM l LEFT JOIN m USING (path) WHERE l.path NOT IN (SELECT path FROM bookmarks)
