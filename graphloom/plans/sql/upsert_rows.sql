-- Winning change per vertex id (latest changed_at, then highest change_id), marked insert or update.
WITH c AS (SELECT DISTINCT * FROM vertex_upserts),
w AS (SELECT *, row_number() OVER (PARTITION BY vertex_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM c)
SELECT w.vertex_id, w.vertex_name, w.vertex_kind, w.changed_at,
       CASE WHEN w.vertex_id IN (SELECT vertex_id FROM graph_vertices) THEN 'update' ELSE 'insert' END AS action
FROM w WHERE rn = 1
