-- Requests, empty requests and distinct normalised queries per UTC hour.
WITH r AS (
  SELECT date_trunc('hour', asked_at) AS hour,
         CASE WHEN q IS NOT NULL AND len(regexp_extract_all(lower(q), '[\p{L}\p{N}]+')) > 0
              THEN array_to_string(regexp_extract_all(lower(q), '[\p{L}\p{N}]+'), ' ') END AS query
  FROM searches
)
SELECT hour, count(*) AS requests, count(*) FILTER (WHERE query IS NULL) AS empty,
       count(DISTINCT query) AS distinct_queries
FROM r GROUP BY hour
