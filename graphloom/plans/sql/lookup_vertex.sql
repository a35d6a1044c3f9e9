-- The vertex row of id 1000.
SELECT * FROM graph_vertices WHERE vertex_id = 1000
