-- Out- and in-degree of every vertex of the host graph; each edge row counts.
WITH v AS (SELECT vertex_id AS id FROM graph_vertices UNION SELECT fromv FROM graph_edges UNION SELECT tov FROM graph_edges),
o AS (SELECT fromv AS id, count(*) AS n FROM graph_edges GROUP BY fromv),
i AS (SELECT tov AS id, count(*) AS n FROM graph_edges GROUP BY tov)
SELECT v.id, coalesce(o.n, 0)::BIGINT AS out_degree, coalesce(i.n, 0)::BIGINT AS in_degree
FROM v LEFT JOIN o ON o.id = v.id LEFT JOIN i ON i.id = v.id
