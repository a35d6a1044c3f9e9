-- The 100 vertex rows with the lowest ids, numbered from 1.
SELECT row_number() OVER (ORDER BY vertex_id)::INTEGER AS position, vertex_id, vertex_name, vertex_kind
FROM graph_vertices ORDER BY vertex_id LIMIT 100
