-- Vertex rows whose kind is exactly 'portal'.
SELECT vertex_id, vertex_name, vertex_kind FROM graph_vertices WHERE vertex_kind = 'portal'
