-- Hops from every vertex to each of the ten vertices with the most incoming edge rows.
WITH RECURSIVE
lm AS (SELECT tov AS id FROM graph_edges GROUP BY tov ORDER BY count(*) DESC, tov LIMIT 10),
e AS (SELECT DISTINCT fromv AS src, tov AS dst FROM graph_edges WHERE fromv <> tov),
d(landmark, id, hops) USING KEY (landmark, id) AS (
  SELECT id, id, 0 FROM lm
  UNION
  SELECT d.landmark, e.src, min(d.hops) + 1 FROM d JOIN e ON e.dst = d.id
  WHERE NOT EXISTS (SELECT 1 FROM recurring.d r WHERE r.landmark = d.landmark AND r.id = e.src)
  GROUP BY d.landmark, e.src
)
SELECT id, landmark, hops::INTEGER AS hops FROM d
