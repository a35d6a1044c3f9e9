-- One edge row per edge-list line whose first two fields are 64-bit integers.
WITH l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM arc_lines),
f AS (SELECT *, string_split_regex(t, '\s+') AS parts FROM l WHERE t <> '' AND NOT starts_with(line, '#'))
SELECT file_name, line_no, CAST(parts[1] AS BIGINT) AS src, CAST(parts[2] AS BIGINT) AS dst FROM f
WHERE len(parts) >= 2
  AND regexp_full_match(parts[1], '[+-]?[0-9]+') AND regexp_full_match(parts[2], '[+-]?[0-9]+')
  AND TRY_CAST(parts[1] AS BIGINT) IS NOT NULL AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL
