-- One row per protein id of the valid vertex documents; the lowest doc_id survives.
WITH d AS (SELECT DISTINCT ON (doc_id, index_name) doc_id, index_name, body FROM interaction_docs),
v AS (SELECT doc_id, CAST(json_extract_string(body, '$.id') AS BIGINT) AS id, json_extract_string(body, '$.symbol') AS symbol
      FROM d WHERE index_name = 'interactome/v'
        AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false)
        AND (json_type(body, '$.id') = 'BIGINT' OR (json_type(body, '$.id') = 'UBIGINT'
             AND TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) IS NOT NULL)))
SELECT id, arg_min(doc_id, doc_id) AS doc_id, arg_min(symbol, doc_id) AS symbol FROM v GROUP BY id
