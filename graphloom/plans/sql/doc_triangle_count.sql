-- Triangles through every protein on the simple undirected interaction graph.
WITH d AS (SELECT DISTINCT ON (doc_id, index_name) doc_id, index_name, body FROM interaction_docs),
j AS (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_object FROM d),
vd AS (SELECT CAST(json_extract_string(body, '$.id') AS BIGINT) AS id FROM j
  WHERE is_object AND index_name = 'interactome/v' AND (json_type(body, '$.id') = 'BIGINT'
    OR (json_type(body, '$.id') = 'UBIGINT' AND TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) IS NOT NULL))),
ed AS (SELECT CAST(json_extract_string(body, '$.source') AS BIGINT) AS src, CAST(json_extract_string(body, '$.target') AS BIGINT) AS dst FROM j
  WHERE is_object AND index_name = 'interactome/e'
    AND (json_type(body, '$.source') = 'BIGINT' OR (json_type(body, '$.source') = 'UBIGINT' AND TRY_CAST(json_extract_string(body, '$.source') AS BIGINT) IS NOT NULL))
    AND (json_type(body, '$.target') = 'BIGINT' OR (json_type(body, '$.target') = 'UBIGINT' AND TRY_CAST(json_extract_string(body, '$.target') AS BIGINT) IS NOT NULL))),
v AS (SELECT id FROM vd UNION SELECT src FROM ed UNION SELECT dst FROM ed),
s AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM ed WHERE src <> dst),
t AS (SELECT x.a, x.b, y.b AS c FROM s x JOIN s y ON y.a = x.a AND y.b > x.b JOIN s z ON z.a = x.b AND z.b = y.b),
k AS (SELECT unnest([a, b, c]) AS id FROM t)
SELECT v.id, coalesce(n, 0)::BIGINT AS triangles FROM v LEFT JOIN (SELECT id, count(*) AS n FROM k GROUP BY id) c USING (id)
