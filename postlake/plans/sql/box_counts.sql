-- Curated posts inside each valid box of each spec.
WITH c AS (SELECT DISTINCT * FROM posts),
b AS (SELECT spec_id, CAST(i AS INTEGER) AS box_no, boxes[i] AS x
      FROM capture_specs, range(1, coalesce(len(boxes), 0) + 1) r(i)),
vb AS (SELECT spec_id, box_no, x.west AS west, x.south AS south, x.east AS east, x.north AS north FROM b
       WHERE coalesce(x.west >= -180 AND x.west <= x.east AND x.east <= 180
                      AND x.south >= -90 AND x.south <= x.north AND x.north <= 90, false)),
hits AS (SELECT vb.spec_id, vb.box_no, count(*) AS n FROM c, vb
         WHERE CASE WHEN c.coordinates IS NOT NULL
                    THEN coalesce(c.coordinates.lon BETWEEN vb.west AND vb.east AND c.coordinates.lat BETWEEN vb.south AND vb.north, false)
                    ELSE coalesce(c.place.west <= vb.east AND c.place.east >= vb.west AND c.place.south <= vb.north AND c.place.north >= vb.south, false) END
         GROUP BY 1, 2)
SELECT vb.spec_id, vb.box_no, coalesce(hits.n, 0) AS posts FROM vb LEFT JOIN hits USING (spec_id, box_no)
