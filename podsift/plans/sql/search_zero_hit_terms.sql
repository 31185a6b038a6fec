-- Searched terms that occur in no transcript, by how many requests had them.
WITH vocabulary AS (
  SELECT DISTINCT unnest(regexp_extract_all(lower(transcription), '[\p{L}\p{N}]+')) AS term
  FROM episodes WHERE transcription IS NOT NULL AND transcription <> 'null'
), asked AS (
  SELECT unnest(list_distinct(regexp_extract_all(lower(q), '[\p{L}\p{N}]+'))) AS term
  FROM (SELECT q FROM searches UNION ALL SELECT q FROM app_searches) WHERE q IS NOT NULL
), missed AS (
  SELECT term, count(*) AS requests FROM asked WHERE term NOT IN (SELECT term FROM vocabulary) GROUP BY term
)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, term) AS INTEGER) AS rank, term, requests FROM missed
