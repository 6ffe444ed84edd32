-- uses: shape_edges
WITH segments AS (
    SELECT DISTINCT iso_a3, list_sort([[x, y], [next_x, next_y]]) AS segment
    FROM shape_edges
    WHERE iso_a3 <> '-99' AND [x, y] <> [next_x, next_y]
)
SELECT a.iso_a3 AS country_code, b.iso_a3 AS neighbour_code, count(*) AS shared_segments
FROM segments a JOIN segments b ON a.segment = b.segment AND a.iso_a3 <> b.iso_a3
GROUP BY ALL
