-- Per folder date: listed data files, their bytes and messages, and unlisted messages.
WITH f AS (SELECT * FROM raw_files WHERE NOT regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^[_.]')),
l AS (SELECT path, size_bytes FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS rn FROM f) WHERE rn = 1),
m AS (SELECT path, count(*) AS n FROM feed_messages GROUP BY path),
fd AS (SELECT l.path, l.size_bytes, coalesce(m.n, 0) AS n,
              try_cast(regexp_extract(l.path, '(?:^|/)(\d{4}-\d{2}-\d{2})/[^/]*$', 1) AS DATE) AS folder_date
       FROM l LEFT JOIN m USING (path)),
u AS (SELECT try_cast(regexp_extract(path, '(?:^|/)(\d{4}-\d{2}-\d{2})/[^/]*$', 1) AS DATE) AS folder_date, sum(n) AS un
      FROM m WHERE path NOT IN (SELECT path FROM l) GROUP BY 1)
SELECT fd.folder_date, count(*) AS files, sum(fd.size_bytes) AS bytes, sum(fd.n) AS messages,
       coalesce(max(u.un), 0) AS unlisted_messages
FROM fd LEFT JOIN u USING (folder_date) WHERE fd.folder_date IS NOT NULL GROUP BY fd.folder_date
