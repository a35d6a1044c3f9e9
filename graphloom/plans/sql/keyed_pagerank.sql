-- Unnormalized PageRank (reset 0.15, tol 1e-4) as the sum of each round's deltas.
WITH RECURSIVE
v AS (SELECT vertex_id AS id FROM graph_vertices UNION SELECT fromv FROM graph_edges UNION SELECT tov FROM graph_edges),
deg AS (SELECT fromv AS src, count(*) AS n FROM graph_edges GROUP BY fromv),
w AS (SELECT e.fromv AS src, e.tov AS dst, 1.0 / d.n AS w FROM graph_edges e JOIN deg d ON d.src = e.fromv),
r(id, delta) AS (
  SELECT id, 0.15::DOUBLE FROM v
  UNION ALL
  SELECT w.dst, 0.85 * sum(r.delta * w.w) FROM r JOIN w ON w.src = r.id WHERE r.delta > 0.0001 GROUP BY w.dst
)
SELECT id, sum(delta) AS rank FROM r GROUP BY id
