-- Distinct unordered pairs of distinct vertices joined by an edge row.
SELECT DISTINCT least(fromv, tov) AS src, greatest(fromv, tov) AS dst FROM graph_edges WHERE fromv <> tov
