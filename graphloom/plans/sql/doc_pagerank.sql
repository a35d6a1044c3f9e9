-- Unnormalized PageRank (reset 0.15, tol 1e-4) of every protein of the interaction documents.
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
deg AS (SELECT src, count(*) AS n FROM ed GROUP BY src),
w AS (SELECT e.src, e.dst, 1.0 / d.n AS w FROM ed e JOIN deg d USING (src)),
r(id, delta) AS (
  SELECT id, 0.15::DOUBLE FROM v
  UNION ALL
  SELECT w.dst, 0.85 * sum(r.delta * w.w) FROM r JOIN w ON w.src = r.id WHERE r.delta > 0.0001 GROUP BY w.dst
)
SELECT id, sum(delta) AS rank FROM r GROUP BY id
