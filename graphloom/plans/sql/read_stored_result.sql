-- Type and value stored at comp['Imported']['origin'] for every vertex row.
SELECT vertex_id, comp['Imported']['origin'].type AS value_type, comp['Imported']['origin'].value AS value
FROM graph_vertices
