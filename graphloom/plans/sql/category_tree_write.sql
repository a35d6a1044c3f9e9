-- The hierarchy read back after the write equals the input rows.
SELECT node_id, node_name, parents FROM vertex_tree
