-- Least hops from origin 1097 to destination 1000 along edge direction (null if none).
WITH RECURSIVE
e AS (SELECT DISTINCT fromv AS src, tov AS dst FROM graph_edges WHERE fromv <> tov),
d(id, hops) USING KEY (id) AS (
  SELECT 1097::BIGINT, 0
  UNION
  SELECT e.dst, min(d.hops) + 1 FROM d JOIN e ON e.src = d.id
  WHERE NOT EXISTS (SELECT 1 FROM recurring.d r WHERE r.id = e.dst)
  GROUP BY e.dst
)
SELECT 1097::BIGINT AS origin, 1000::BIGINT AS destination, (SELECT hops FROM d WHERE id = 1000)::INTEGER AS hops
