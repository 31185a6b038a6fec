-- The top ten BM25 hits of every logged request.
WITH docs AS (
  SELECT id, regexp_extract_all(lower(transcription), '[\p{L}\p{N}]+') AS toks
  FROM episodes WHERE transcription IS NOT NULL AND transcription <> 'null'
), c AS (SELECT id, toks, len(toks) AS dl FROM docs WHERE len(toks) > 0),
stats AS (SELECT count(*) AS n, avg(dl) AS avgdl FROM c),
reqs AS (SELECT query_id, array_to_string(regexp_extract_all(lower(q), '[\p{L}\p{N}]+'), ' ') AS query
         FROM searches WHERE q IS NOT NULL AND len(regexp_extract_all(lower(q), '[\p{L}\p{N}]+')) > 0),
qt AS (SELECT query, term, count(*) AS qtf
       FROM (SELECT query, unnest(string_split(query, ' ')) AS term FROM (SELECT DISTINCT query FROM reqs))
       GROUP BY query, term),
tf AS (SELECT id, dl, term, count(*) AS tf FROM (SELECT id, dl, unnest(toks) AS term FROM c)
       WHERE term IN (SELECT term FROM qt) GROUP BY id, dl, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
scores AS (
  SELECT qt.query, tf.id, round(sum(qt.qtf * ln(1 + (stats.n - df.df + 0.5) / (df.df + 0.5)) * tf.tf * 2.2
                 / (tf.tf + 1.2 * (0.25 + 0.75 * tf.dl / stats.avgdl))), 6) AS score
  FROM tf JOIN qt USING (term) JOIN df USING (term), stats GROUP BY qt.query, tf.id
), ranked AS (
  SELECT query, id, score, row_number() OVER (PARTITION BY query ORDER BY score DESC, id) AS rank FROM scores
)
SELECT r.query_id, CAST(k.rank AS INTEGER) AS rank, k.id, k.score
FROM reqs r JOIN ranked k ON k.query = r.query
WHERE k.rank <= 10
