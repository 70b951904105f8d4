-- Location spellings grouped by trimmed, lower-cased form.
WITH c AS (SELECT DISTINCT * FROM posts),
n AS (SELECT "user".location AS loc, lower(regexp_replace("user".location, '^\s+|\s+$', '', 'g')) AS location_norm
      FROM c WHERE "user".location IS NOT NULL)
SELECT location_norm, count(DISTINCT loc) AS variants, count(*) AS posts FROM n WHERE location_norm <> '' GROUP BY 1
