"""Catalog of the batch jobs by name, for the command line and for tests.

Every job is a function ``job(spark, store, **params) -> DataFrame`` where
``store`` is the folder holding the input tables.
"""

from __future__ import annotations

from graphloom.plans import documents, edge_list, host_graph, host_structure, requests, tables

JOBS = {
    "top_ranked_hosts": host_graph.top_ranked_hosts,
    "keyed_pagerank": host_graph.keyed_pagerank,
    "keyed_pagerank_write_back": host_graph.keyed_pagerank_write_back,
    "keyed_pagerank_normalized": host_graph.keyed_pagerank_normalized,
    "pagerank_limit": host_graph.pagerank_limit,
    "personalized_pagerank": host_graph.personalized_pagerank_job,
    "keyed_components": host_graph.keyed_components,
    "keyed_components_write_back": host_graph.keyed_components_write_back,
    "component_sizes": host_graph.component_sizes,
    "keyed_strong_components": host_graph.keyed_strong_components,
    "strong_within_weak": host_graph.strong_within_weak,
    "keyed_triangle_count": host_graph.keyed_triangle_count,
    "keyed_triangles_write_back": host_graph.keyed_triangles_write_back,
    "all_results_write_back": host_graph.all_results_write_back,
    "keyed_hop_distance": host_graph.keyed_hop_distance,
    "landmark_distances": host_graph.landmark_distances,
    "hub_landmark_distances": host_graph.hub_landmark_distances,
    "build_graph": host_graph.build_graph,
    "add_vertices": host_graph.add_vertices,
    "degree_table": host_graph.degree_table,
    "sink_vertices": host_graph.sink_vertices,
    "edge_weights": host_graph.edge_weights,
    "filter_vertices": host_graph.filter_vertices,
    "filter_edges": host_graph.filter_edges,
    "orient_edges": host_graph.orient_edges,
    "simplify_edges": host_graph.simplify_edges,
    "graph_counts": host_graph.graph_counts,
    "triplets": host_graph.triplets,
    "property_graph_sentences": host_graph.property_graph_sentences,
    "preview_vertices": host_graph.preview_vertices,
    "lookup_vertex": host_graph.lookup_vertex,
    "read_stored_result": host_graph.read_stored_result,
    "encrypt_columns": host_graph.encrypt_columns,
    "decrypt_columns": host_graph.decrypt_columns,
    "load_edge_list_tables": edge_list.load_edge_list_tables,
    "edge_list_quarantine": edge_list.edge_list_quarantine,
    "edge_list_pagerank": edge_list.edge_list_pagerank,
    "edge_list_ranks_labelled": edge_list.edge_list_ranks_labelled,
    "edge_list_components_labelled": edge_list.edge_list_components_labelled,
    "edge_list_triangles_labelled": edge_list.edge_list_triangles_labelled,
    "edge_list_strong_components": edge_list.edge_list_strong_components,
    "edge_list_most_related": edge_list.edge_list_most_related,
    "legacy_personalized_pagerank": edge_list.legacy_personalized_pagerank_job,
    "edge_list_hop_distance": edge_list.edge_list_hop_distance,
    "doc_components": documents.doc_components,
    "doc_pagerank": documents.doc_pagerank,
    "doc_triangle_count": documents.doc_triangle_count,
    "doc_quarantine": documents.doc_quarantine,
    "dedupe_vertices": documents.dedupe_vertices,
    "word_count": requests.word_count,
    "request_word_counts": requests.request_word_counts,
    "request_validation": requests.request_validation,
    "request_hop_distances": requests.request_hop_distances,
    "request_most_related": requests.request_most_related,
    "request_pagerank_runs": requests.request_pagerank_runs,
    "category_tree_write": tables.category_tree_write,
    "upsert_rows": tables.upsert_rows,
    "vertex_upsert_merge": tables.vertex_upsert_merge,
    "host_communities": host_structure.host_communities,
    "category_rank_rollup": host_structure.category_rank_rollup,
    "strong_component_map": host_structure.strong_component_map,
    "link_trusses": host_structure.link_trusses,
    "host_closeness": host_structure.host_closeness,
    "host_affinity": host_structure.host_affinity,
    "monthly_host_ranks": host_structure.monthly_host_ranks,
    "refreshed_host_ranks": host_structure.refreshed_host_ranks,
    "named_tables_pagerank": host_graph.named_tables_pagerank,
    "document_graph_write_back": documents.document_graph_write_back,
    "shortest_routes": requests.shortest_routes,
    "hop_distance_bounds": requests.hop_distance_bounds,
}
