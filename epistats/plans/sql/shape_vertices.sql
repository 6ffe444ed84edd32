WITH shapes AS (
    SELECT shape_id, iso_a3, CASE TRY(geometry ->> 'type')
        WHEN 'Polygon' THEN [TRY((geometry -> 'coordinates')::DOUBLE[][][])]
        WHEN 'MultiPolygon' THEN TRY((geometry -> 'coordinates')::DOUBLE[][][][])
    END AS polygons
    FROM country_shapes
), polygons AS (
    SELECT shape_id, iso_a3, generate_subscripts(polygons, 1) AS p, unnest(polygons) AS rings
    FROM shapes
), rings AS (
    SELECT shape_id, iso_a3, p, generate_subscripts(rings, 1) AS r, unnest(rings) AS ring
    FROM polygons
), vertices AS (
    SELECT shape_id, iso_a3, p, r, generate_subscripts(ring, 1) AS v, unnest(ring) AS vertex
    FROM rings
)
SELECT
    shape_id,
    iso_a3,
    (p - 1)::INTEGER AS polygon_no,
    (r - 1)::INTEGER AS ring_no,
    (v - 1)::INTEGER AS vertex_no,
    vertex[1] AS x,
    vertex[2] AS y
FROM vertices
