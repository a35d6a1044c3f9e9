-- Vertex rows plus every edge endpoint without a row, flagged as added.
SELECT vertex_id AS id, vertex_name, false AS added FROM graph_vertices
UNION ALL
SELECT e.id, NULL AS vertex_name, true AS added
FROM (SELECT fromv AS id FROM graph_edges UNION SELECT tov FROM graph_edges) e
WHERE e.id NOT IN (SELECT vertex_id FROM graph_vertices)
