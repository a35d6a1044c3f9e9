-- Every edge row with its smaller endpoint first.
SELECT edge_id, least(fromv, tov) AS src, greatest(fromv, tov) AS dst FROM graph_edges
