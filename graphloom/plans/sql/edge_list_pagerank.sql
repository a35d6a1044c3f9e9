-- Unnormalized PageRank (reset 0.15, tol 1e-4) of the vertices of the text edge list.
WITH RECURSIVE l AS (SELECT file_name, line_no, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM arc_lines),
f AS (SELECT *, string_split_regex(t, '\s+') AS parts FROM l WHERE t <> '' AND NOT starts_with(line, '#')),
arcs AS (SELECT CAST(parts[1] AS BIGINT) AS src, CAST(parts[2] AS BIGINT) AS dst FROM f
  WHERE len(parts) >= 2 AND regexp_full_match(parts[1], '[+-]?[0-9]+') AND regexp_full_match(parts[2], '[+-]?[0-9]+')
    AND TRY_CAST(parts[1] AS BIGINT) IS NOT NULL AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL),
v AS (SELECT src AS id FROM arcs UNION SELECT dst FROM arcs),
deg AS (SELECT src, count(*) AS n FROM arcs GROUP BY src),
w AS (SELECT a.src, a.dst, 1.0 / d.n AS w FROM arcs a JOIN deg d USING (src)),
r(id, delta) AS (
  SELECT id, 0.15::DOUBLE FROM v
  UNION ALL
  SELECT w.dst, 0.85 * sum(r.delta * w.w) FROM r JOIN w ON w.src = r.id WHERE r.delta > 0.0001 GROUP BY w.dst
)
SELECT id, sum(delta) AS rank FROM r GROUP BY id
