-- Vertex and edge counts of the host graph, all and filtered.
SELECT
  (SELECT count(*) FROM graph_vertices) AS vertex_rows,
  (SELECT count(*) FROM (SELECT vertex_id FROM graph_vertices UNION SELECT fromv FROM graph_edges UNION SELECT tov FROM graph_edges)) AS vertices,
  (SELECT count(*) FROM graph_edges) AS edges,
  (SELECT count(*) FROM graph_edges WHERE fromv = tov) AS loops,
  (SELECT count(*) FROM graph_edges WHERE fromv > tov) AS descending,
  (SELECT count(*) FROM (SELECT DISTINCT fromv, tov FROM graph_edges)) AS distinct_pairs
