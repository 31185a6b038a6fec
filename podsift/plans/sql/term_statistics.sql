-- Document and collection frequency per term, corpus size and mean length.
WITH docs AS (
  SELECT id, regexp_extract_all(lower(transcription), '[\p{L}\p{N}]+') AS toks
  FROM episodes WHERE transcription IS NOT NULL AND transcription <> 'null'
), c AS (SELECT id, toks, len(toks) AS dl FROM docs WHERE len(toks) > 0),
p AS (SELECT term, id, count(*) AS tf FROM (SELECT id, unnest(toks) AS term FROM c) GROUP BY term, id)
SELECT term, count(*) AS df, sum(tf) AS cf,
       (SELECT count(*) FROM c) AS n_docs, (SELECT avg(dl) FROM c) AS avgdl
FROM p GROUP BY term
