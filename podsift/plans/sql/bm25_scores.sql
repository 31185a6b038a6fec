-- BM25 (k1 = 1.2, b = 0.75) of every episode matching the default query.
WITH docs AS (
  SELECT id, regexp_extract_all(lower(transcription), '[\p{L}\p{N}]+') AS toks
  FROM episodes WHERE transcription IS NOT NULL AND transcription <> 'null'
), c AS (SELECT id, toks, len(toks) AS dl FROM docs WHERE len(toks) > 0),
stats AS (SELECT count(*) AS n, avg(dl) AS avgdl FROM c),
q AS (SELECT term, count(*) AS qtf
      FROM (SELECT unnest(regexp_extract_all(lower('quairkwospean'), '[\p{L}\p{N}]+')) AS term) GROUP BY term),
tf AS (SELECT id, dl, term, count(*) AS tf FROM (SELECT id, dl, unnest(toks) AS term FROM c)
       WHERE term IN (SELECT term FROM q) GROUP BY id, dl, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
scores AS (
  SELECT tf.id, round(sum(q.qtf * ln(1 + (stats.n - df.df + 0.5) / (df.df + 0.5)) * tf.tf * 2.2
                 / (tf.tf + 1.2 * (0.25 + 0.75 * tf.dl / stats.avgdl))), 6) AS score,
         count(*) AS matched
  FROM tf JOIN q USING (term) JOIN df USING (term), stats GROUP BY tf.id
)
SELECT id, score FROM scores
