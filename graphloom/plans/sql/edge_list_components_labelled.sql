-- Weak component of each labelled vertex of the text edge list, with its user names.
WITH RECURSIVE l AS (SELECT file_name, line_no, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM arc_lines),
f AS (SELECT *, string_split_regex(t, '\s+') AS parts FROM l WHERE t <> '' AND NOT starts_with(line, '#')),
arcs AS (SELECT CAST(parts[1] AS BIGINT) AS src, CAST(parts[2] AS BIGINT) AS dst FROM f
  WHERE len(parts) >= 2 AND regexp_full_match(parts[1], '[+-]?[0-9]+') AND regexp_full_match(parts[2], '[+-]?[0-9]+')
    AND TRY_CAST(parts[1] AS BIGINT) IS NOT NULL AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL),
v AS (SELECT src AS id FROM arcs UNION SELECT dst FROM arcs),
users AS (SELECT DISTINCT CAST(regexp_replace(split_part(line, ',', 1), '^\s+|\s+$', '', 'g') AS BIGINT) AS id, regexp_replace(split_part(line, ',', 2), '^\s+|\s+$', '', 'g') AS name
  FROM label_lines WHERE file_name LIKE 'labels/users-%.csv'
    AND regexp_full_match(regexp_replace(split_part(line, ',', 1), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
    AND TRY_CAST(regexp_replace(split_part(line, ',', 1), '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL
    AND regexp_replace(split_part(line, ',', 2), '^\s+|\s+$', '', 'g') <> ''),
u AS (SELECT src AS a, dst AS b FROM arcs UNION SELECT dst, src FROM arcs),
cc(id, component) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION
  SELECT u.b, min(cc.component) FROM cc JOIN u ON u.a = cc.id
  GROUP BY u.b
  HAVING min(cc.component) < (SELECT r.component FROM recurring.cc r WHERE r.id = u.b)
)
SELECT users.id, users.name, cc.component FROM users JOIN cc USING (id)
