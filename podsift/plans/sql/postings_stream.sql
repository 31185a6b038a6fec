-- Postings of each id's current transcript (its latest successful one).
WITH ok AS (SELECT id, max(run_id) AS run_id FROM transcripts WHERE status = 0 GROUP BY id),
cur AS (
  SELECT t.id, nullif(max(t.transcription), 'null') AS transcription
  FROM transcripts t JOIN ok ON ok.id = t.id AND ok.run_id = t.run_id AND t.status = 0 GROUP BY t.id
), docs AS (
  SELECT id, regexp_extract_all(lower(transcription), '[\p{L}\p{N}]+') AS toks FROM cur WHERE transcription IS NOT NULL
), c AS (SELECT id, toks, len(toks) AS dl FROM docs WHERE len(toks) > 0)
SELECT term, id, count(*) AS tf, CAST(any_value(dl) AS INTEGER) AS dl
FROM (SELECT id, dl, unnest(toks) AS term FROM c) GROUP BY term, id
