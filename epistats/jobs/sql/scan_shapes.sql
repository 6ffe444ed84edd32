-- uses: shape_vertices
SELECT * FROM shape_vertices
