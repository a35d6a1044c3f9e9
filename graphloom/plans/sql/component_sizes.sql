-- Number of vertices in every weakly connected component of the host graph.
WITH RECURSIVE
v AS (SELECT vertex_id AS id FROM graph_vertices UNION SELECT fromv FROM graph_edges UNION SELECT tov FROM graph_edges),
u AS (SELECT fromv AS a, tov AS b FROM graph_edges UNION SELECT tov, fromv FROM graph_edges),
cc(id, component) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION
  SELECT u.b, min(cc.component) FROM cc JOIN u ON u.a = cc.id
  GROUP BY u.b
  HAVING min(cc.component) < (SELECT r.component FROM recurring.cc r WHERE r.id = u.b)
)
SELECT component, count(*) AS vertices FROM cc GROUP BY component
