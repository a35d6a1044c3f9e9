-- Vertices of the host graph with no outgoing edge row, and their incoming rows.
WITH v AS (SELECT vertex_id AS id FROM graph_vertices UNION SELECT fromv FROM graph_edges UNION SELECT tov FROM graph_edges),
i AS (SELECT tov AS id, count(*) AS n FROM graph_edges GROUP BY tov)
SELECT v.id, coalesce(i.n, 0)::BIGINT AS in_edges
FROM v LEFT JOIN i ON i.id = v.id
WHERE v.id NOT IN (SELECT fromv FROM graph_edges)
