-- Triangles through every vertex of the simple undirected host graph.
WITH
v AS (SELECT vertex_id AS id FROM graph_vertices UNION SELECT fromv FROM graph_edges UNION SELECT tov FROM graph_edges),
s AS (SELECT DISTINCT least(fromv, tov) AS a, greatest(fromv, tov) AS b FROM graph_edges WHERE fromv <> tov),
t AS (SELECT x.a, x.b, y.b AS c FROM s x JOIN s y ON y.a = x.a AND y.b > x.b JOIN s z ON z.a = x.b AND z.b = y.b),
k AS (SELECT unnest([a, b, c]) AS id FROM t)
SELECT v.id, coalesce(n, 0)::BIGINT AS triangles FROM v LEFT JOIN (SELECT id, count(*) AS n FROM k GROUP BY id) c USING (id)
