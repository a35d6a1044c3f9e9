-- Every distinct request with its first failed parameter rule (null when valid).
WITH r AS (SELECT DISTINCT ON (request_id) request_id, class_path, params, input_text FROM job_requests),
p AS (SELECT request_id, class_path, input_text,
        regexp_replace(params['origin.string'], '^\s+|\s+$', '', 'g') AS origin,
        regexp_replace(params['destination.string'], '^\s+|\s+$', '', 'g') AS destination,
        regexp_replace(params['seed.string'], '^\s+|\s+$', '', 'g') AS seed,
        regexp_replace(params['tolerance.string'], '^\s+|\s+$', '', 'g') AS tol,
        regexp_replace(params['alpha.string'], '^\s+|\s+$', '', 'g') AS alpha
      FROM r),
n AS (SELECT *,
        CASE WHEN regexp_full_match(origin, '[+-]?[0-9]+') THEN TRY_CAST(origin AS BIGINT) END AS o,
        CASE WHEN regexp_full_match(destination, '[+-]?[0-9]+') THEN TRY_CAST(destination AS BIGINT) END AS d,
        CASE WHEN regexp_full_match(seed, '[+-]?[0-9]+') THEN TRY_CAST(seed AS BIGINT) END AS s,
        CASE WHEN regexp_full_match(tol, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tol AS DOUBLE) END AS t,
        CASE WHEN regexp_full_match(alpha, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(alpha AS DOUBLE) END AS a
      FROM p),
c AS (SELECT request_id, class_path,
  CASE WHEN class_path NOT IN ('graph.jobs.WordCount', 'graph.jobs.HopDistance', 'graph.jobs.PageRank',
                               'graph.jobs.PersonalizedRank', 'graph.jobs.Components', 'graph.jobs.Echo')
         THEN 'unknown job class'
       WHEN class_path = 'graph.jobs.HopDistance' AND o IS NULL THEN 'origin.string is not a 64-bit integer'
       WHEN class_path = 'graph.jobs.HopDistance' AND d IS NULL THEN 'destination.string is not a 64-bit integer'
       WHEN class_path = 'graph.jobs.PersonalizedRank' AND s IS NULL THEN 'seed.string is not a 64-bit integer'
       WHEN class_path = 'graph.jobs.PersonalizedRank' AND tol IS NOT NULL AND (t IS NULL OR t <= 0)
         THEN 'tolerance.string is not a positive number'
       WHEN class_path = 'graph.jobs.PageRank' AND (t IS NULL OR t <= 0) THEN 'tolerance.string is not a positive number'
       WHEN class_path = 'graph.jobs.WordCount' AND input_text IS NULL THEN 'input_text is missing'
       WHEN alpha IS NOT NULL AND (a IS NULL OR a < 0 OR a >= 1) THEN 'alpha.string is not a number in [0, 1)'
  END AS problem FROM n)
SELECT request_id, class_path, problem IS NULL AS valid, problem FROM c
