-- uses: shape_edges
WITH rings AS (
    SELECT
        shape_id,
        if(ring_no = 0, 1, -1) AS role,
        sum(x * next_y - next_x * y) AS area,
        sum((x + next_x) * (x * next_y - next_x * y)) AS moment_x,
        sum((y + next_y) * (x * next_y - next_x * y)) AS moment_y
    FROM shape_edges
    GROUP BY shape_id, polygon_no, ring_no
), points AS (
    SELECT
        shape_id,
        sum(role * sign(area) * moment_x) / (3 * sum(role * abs(area))) AS country_long,
        sum(role * sign(area) * moment_y) / (3 * sum(role * abs(area))) AS country_lat
    FROM rings
    GROUP BY shape_id
    HAVING abs(sum(role * abs(area))) > 1e-10
)
SELECT shape_id, iso_a3 AS country_code, country_long, country_lat
FROM country_shapes LEFT JOIN points USING (shape_id)
