-- Weak component of every protein of the valid interaction documents.
WITH RECURSIVE d AS (SELECT DISTINCT ON (doc_id, index_name) doc_id, index_name, body FROM interaction_docs),
j AS (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_object FROM d),
vd AS (SELECT CAST(json_extract_string(body, '$.id') AS BIGINT) AS id FROM j
  WHERE is_object AND index_name = 'interactome/v' AND (json_type(body, '$.id') = 'BIGINT'
    OR (json_type(body, '$.id') = 'UBIGINT' AND TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) IS NOT NULL))),
ed AS (SELECT CAST(json_extract_string(body, '$.source') AS BIGINT) AS src, CAST(json_extract_string(body, '$.target') AS BIGINT) AS dst FROM j
  WHERE is_object AND index_name = 'interactome/e'
    AND (json_type(body, '$.source') = 'BIGINT' OR (json_type(body, '$.source') = 'UBIGINT' AND TRY_CAST(json_extract_string(body, '$.source') AS BIGINT) IS NOT NULL))
    AND (json_type(body, '$.target') = 'BIGINT' OR (json_type(body, '$.target') = 'UBIGINT' AND TRY_CAST(json_extract_string(body, '$.target') AS BIGINT) IS NOT NULL))),
v AS (SELECT id FROM vd UNION SELECT src FROM ed UNION SELECT dst FROM ed),
u AS (SELECT src AS a, dst AS b FROM ed UNION SELECT dst, src FROM ed),
cc(id, component) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION
  SELECT u.b, min(cc.component) FROM cc JOIN u ON u.a = cc.id
  GROUP BY u.b
  HAVING min(cc.component) < (SELECT r.component FROM recurring.cc r WHERE r.id = u.b)
)
SELECT id, component FROM cc
