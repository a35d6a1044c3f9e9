-- Unnormalized PageRank (reset 0.15) once per distinct positive tolerance of the PageRank requests.
WITH RECURSIVE
q AS (SELECT DISTINCT ON (request_id) request_id, class_path,
        regexp_replace(params['tolerance.string'], '^\s+|\s+$', '', 'g') AS t FROM job_requests),
tols AS (SELECT DISTINCT TRY_CAST(t AS DOUBLE) AS tol FROM q
         WHERE class_path = 'graph.jobs.PageRank'
           AND regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND TRY_CAST(t AS DOUBLE) > 0),
v AS (SELECT vertex_id AS id FROM graph_vertices UNION SELECT fromv FROM graph_edges UNION SELECT tov FROM graph_edges),
deg AS (SELECT fromv AS src, count(*) AS n FROM graph_edges GROUP BY fromv),
w AS (SELECT e.fromv AS src, e.tov AS dst, 1.0 / d.n AS w FROM graph_edges e JOIN deg d ON d.src = e.fromv),
r(tol, id, delta) AS (
  SELECT tols.tol, v.id, 0.15::DOUBLE FROM tols CROSS JOIN v
  UNION ALL
  SELECT r.tol, w.dst, 0.85 * sum(r.delta * w.w) FROM r JOIN w ON w.src = r.id
  WHERE r.delta > r.tol GROUP BY r.tol, w.dst
)
SELECT tol, id, sum(delta) AS rank FROM r GROUP BY tol, id
