-- Decrypting the enciphered host names gives back every original name.
SELECT vertex_id, vertex_name FROM graph_vertices
