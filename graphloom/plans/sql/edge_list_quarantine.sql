-- Edge-list lines that are not blank, not comments and not two 64-bit integers first,
-- with the first failed check as the reason.
WITH l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM arc_lines),
f AS (SELECT *, string_split_regex(t, '\s+') AS parts FROM l WHERE t <> '' AND NOT starts_with(line, '#')),
r AS (
  SELECT file_name, line_no, line,
    CASE WHEN len(parts) < 2 THEN 'fewer than two fields'
         WHEN NOT regexp_full_match(parts[1], '[+-]?[0-9]+') THEN 'source is not an integer'
         WHEN NOT regexp_full_match(parts[2], '[+-]?[0-9]+') THEN 'target is not an integer'
         WHEN TRY_CAST(parts[1] AS BIGINT) IS NULL THEN 'source outside the 64-bit range'
         WHEN TRY_CAST(parts[2] AS BIGINT) IS NULL THEN 'target outside the 64-bit range'
    END AS reason
  FROM f)
SELECT * FROM r WHERE reason IS NOT NULL
