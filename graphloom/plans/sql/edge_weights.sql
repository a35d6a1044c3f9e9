-- PageRank transition weight of every edge row: one over its source's out-degree.
SELECT e.edge_id, e.fromv, e.tov, 1.0 / d.n AS weight
FROM graph_edges e JOIN (SELECT fromv, count(*) AS n FROM graph_edges GROUP BY fromv) d USING (fromv)
