-- Occurrences of each space-separated word over distinct requests' texts.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, input_text FROM job_requests),
w AS (SELECT unnest(string_split(input_text, ' ')) AS word FROM r WHERE input_text IS NOT NULL)
SELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY word
