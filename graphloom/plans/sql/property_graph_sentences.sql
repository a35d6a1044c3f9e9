-- 'A is the R of B' per edge row; ids without a vertex row are named 'unknown host'.
SELECT e.edge_id,
       CASE WHEN s.vertex_id IS NULL THEN 'unknown host' ELSE s.vertex_name END
       || ' is the ' || e.relationship || ' of ' ||
       CASE WHEN d.vertex_id IS NULL THEN 'unknown host' ELSE d.vertex_name END AS sentence
FROM graph_edges e LEFT JOIN graph_vertices s ON s.vertex_id = e.fromv
LEFT JOIN graph_vertices d ON d.vertex_id = e.tov
