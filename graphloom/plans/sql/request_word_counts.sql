-- Words of each distinct word-count request counted separately.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, class_path, input_text FROM job_requests),
w AS (SELECT request_id, unnest(string_split(input_text, ' ')) AS word FROM r
      WHERE class_path = 'graph.jobs.WordCount' AND input_text IS NOT NULL)
SELECT request_id, word, count(*) AS count FROM w WHERE word <> '' GROUP BY request_id, word
