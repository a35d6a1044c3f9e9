-- Least number of arcs from arc id 101 to arc id 0 along arc direction (null if none).
WITH RECURSIVE
l AS (SELECT line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM arc_lines),
f AS (SELECT *, string_split_regex(t, '\s+') AS parts FROM l WHERE t <> '' AND NOT starts_with(line, '#')),
arcs AS (SELECT CAST(parts[1] AS BIGINT) AS src, CAST(parts[2] AS BIGINT) AS dst FROM f
  WHERE len(parts) >= 2 AND regexp_full_match(parts[1], '[+-]?[0-9]+') AND regexp_full_match(parts[2], '[+-]?[0-9]+')
    AND TRY_CAST(parts[1] AS BIGINT) IS NOT NULL AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL),
e AS (SELECT DISTINCT src, dst FROM arcs WHERE src <> dst),
d(id, hops) USING KEY (id) AS (
  SELECT 101::BIGINT, 0
  UNION
  SELECT e.dst, min(d.hops) + 1 FROM d JOIN e ON e.src = d.id
  WHERE NOT EXISTS (SELECT 1 FROM recurring.d r WHERE r.id = e.dst)
  GROUP BY e.dst
)
SELECT 101::BIGINT AS origin, 0::BIGINT AS destination, (SELECT hops FROM d WHERE id = 0)::INTEGER AS hops
