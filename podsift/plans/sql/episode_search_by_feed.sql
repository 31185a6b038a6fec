-- The ten best episodes of one feed for the default query, scored over all feeds.
WITH c AS (
  SELECT id, feed, toks, len(toks) AS dl FROM (
    SELECT id, feed, regexp_extract_all(lower(transcription), '[\p{L}\p{N}]+') AS toks
    FROM episodes WHERE transcription IS NOT NULL AND transcription <> 'null')
  WHERE len(toks) > 0
), stats AS (SELECT count(*) AS n, avg(dl) AS avgdl FROM c),
tf AS (SELECT id, feed, dl, len(list_filter(toks, lambda t: t = 'quairkwospean')) AS tf FROM c),
df AS (SELECT count(*) AS df FROM tf WHERE tf > 0),
scores AS (
  SELECT id, round(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)), 6) AS score
  FROM tf, df, stats WHERE tf > 0 AND feed = 'https://feeds.dailyloop.example/show/rss.xml'
), ranked AS (SELECT *, row_number() OVER (ORDER BY score DESC, id) AS rank FROM scores)
SELECT CAST(rank AS INTEGER) AS rank, 'quairkwospean' AS query, e.feed, e.id, score, title, published, audiourl, transcription
FROM ranked JOIN episodes e USING (id) WHERE rank <= 10
