-- Curated posts with a point per one-degree cell.
WITH c AS (SELECT DISTINCT * FROM posts)
SELECT CAST(floor(coordinates.lon) AS INTEGER) AS cell_lon, CAST(floor(coordinates.lat) AS INTEGER) AS cell_lat,
       count(*) AS posts
FROM c WHERE coordinates.lon IS NOT NULL AND coordinates.lat IS NOT NULL GROUP BY 1, 2
