-- (term, id, tf, dl) over transcripts with at least one token.
WITH docs AS (
  SELECT id, regexp_extract_all(lower(transcription), '[\p{L}\p{N}]+') AS toks
  FROM episodes WHERE transcription IS NOT NULL AND transcription <> 'null'
), c AS (SELECT id, toks, len(toks) AS dl FROM docs WHERE len(toks) > 0)
SELECT term, id, count(*) AS tf, CAST(any_value(dl) AS INTEGER) AS dl
FROM (SELECT id, dl, unnest(toks) AS term FROM c) GROUP BY term, id
