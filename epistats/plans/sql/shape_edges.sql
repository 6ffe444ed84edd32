-- uses: shape_vertices
SELECT
    *,
    coalesce(lead(x) OVER ring, first_value(x) OVER ring) AS next_x,
    coalesce(lead(y) OVER ring, first_value(y) OVER ring) AS next_y
FROM shape_vertices
WINDOW ring AS (PARTITION BY shape_id, polygon_no, ring_no ORDER BY vertex_no)
