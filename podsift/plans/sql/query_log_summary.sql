-- Requests, first and last time asked, and matching episodes per normalised query.
WITH docs AS (
  SELECT id, regexp_extract_all(lower(transcription), '[\p{L}\p{N}]+') AS toks
  FROM episodes WHERE transcription IS NOT NULL AND transcription <> 'null'
), c AS (SELECT id, toks FROM docs WHERE len(toks) > 0),
reqs AS (SELECT asked_at, array_to_string(regexp_extract_all(lower(q), '[\p{L}\p{N}]+'), ' ') AS query
         FROM searches WHERE q IS NOT NULL AND len(regexp_extract_all(lower(q), '[\p{L}\p{N}]+')) > 0),
qt AS (SELECT DISTINCT query, unnest(string_split(query, ' ')) AS term FROM (SELECT DISTINCT query FROM reqs)),
dt AS (SELECT DISTINCT id, unnest(toks) AS term FROM c),
m AS (SELECT qt.query, count(DISTINCT dt.id) AS matches FROM qt JOIN dt USING (term) GROUP BY qt.query)
SELECT r.query, count(*) AS requests, min(r.asked_at) AS first_asked, max(r.asked_at) AS last_asked,
       coalesce(any_value(m.matches), 0) AS matches
FROM reqs r LEFT JOIN m ON m.query = r.query
GROUP BY r.query
