-- PageRank restarted at vertex 1097 (tol 1e-3), normalized to sum 1; unreached vertices have 0.
WITH RECURSIVE
v AS (SELECT vertex_id AS id FROM graph_vertices UNION SELECT fromv FROM graph_edges UNION SELECT tov FROM graph_edges),
deg AS (SELECT fromv AS src, count(*) AS n FROM graph_edges GROUP BY fromv),
w AS (SELECT e.fromv AS src, e.tov AS dst, 1.0 / d.n AS w FROM graph_edges e JOIN deg d ON d.src = e.fromv),
r(id, delta) AS (
  SELECT 1097::BIGINT, 1.0::DOUBLE
  UNION ALL
  SELECT w.dst, 0.85 * sum(r.delta * w.w) FROM r JOIN w ON w.src = r.id WHERE r.delta > 0.001 GROUP BY w.dst
),
rk AS (SELECT id, sum(delta) AS rank FROM r GROUP BY id)
SELECT v.id, coalesce(rk.rank / (SELECT sum(rank) FROM rk), 0.0) AS rank FROM v LEFT JOIN rk USING (id)
