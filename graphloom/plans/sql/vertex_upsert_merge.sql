-- Vertex table after applying the latest change per vertex id (new ids inserted).
WITH c AS (SELECT DISTINCT * FROM vertex_upserts),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vertex_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM c) WHERE rn = 1)
SELECT coalesce(v.vertex_id, w.vertex_id) AS vertex_id,
       CASE WHEN w.vertex_id IS NOT NULL THEN w.vertex_name ELSE v.vertex_name END AS vertex_name,
       CASE WHEN w.vertex_id IS NOT NULL THEN w.vertex_kind ELSE v.vertex_kind END AS vertex_kind,
       v.category_id, v.first_seen, v.comp
FROM graph_vertices v FULL OUTER JOIN w ON v.vertex_id = w.vertex_id
