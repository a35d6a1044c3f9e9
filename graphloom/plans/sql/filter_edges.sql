-- Edge rows whose source id is greater than their target id.
SELECT edge_id, fromv, tov, relationship FROM graph_edges WHERE fromv > tov
