-- Every edge row with name and kind of both endpoints (null without a vertex row).
SELECT e.edge_id, e.relationship, e.fromv AS src_id, s.vertex_name AS src_name, s.vertex_kind AS src_kind,
       e.tov AS dst_id, d.vertex_name AS dst_name, d.vertex_kind AS dst_kind
FROM graph_edges e LEFT JOIN graph_vertices s ON s.vertex_id = e.fromv
LEFT JOIN graph_vertices d ON d.vertex_id = e.tov
