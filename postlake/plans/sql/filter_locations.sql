-- Posts inside a box of spec 1003: by point, else by place rectangle.
WITH b AS (SELECT unnest(boxes) AS x FROM capture_specs WHERE spec_id = 1003),
bb AS (SELECT x.west AS west, x.south AS south, x.east AS east, x.north AS north FROM b)
SELECT p.id, p.coordinates.lon AS lon, p.coordinates.lat AS lat FROM posts p
WHERE EXISTS (SELECT 1 FROM bb x WHERE CASE WHEN p.coordinates IS NOT NULL THEN coalesce(p.coordinates.lon BETWEEN x.west AND x.east AND p.coordinates.lat BETWEEN x.south AND x.north, false) ELSE coalesce(p.place.west <= x.east AND p.place.east >= x.west AND p.place.south <= x.north AND p.place.north >= x.south, false) END)
