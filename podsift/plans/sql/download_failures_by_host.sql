-- Download attempts, failures, episodes and commonest error per audio host.
WITH a AS (
  SELECT d.id, d.downloaded, d.error,
         CASE WHEN strpos(e.audiourl, '://') > 0
              THEN lower(regexp_extract(e.audiourl, '://([^/?]*)', 1)) END AS host
  FROM downloads d JOIN episodes e ON e.id = d.id
), errs AS (
  SELECT host, error, count(*) AS n FROM a
  WHERE NOT downloaded AND error IS NOT NULL AND error <> '' GROUP BY host, error
), top AS (
  SELECT host, arg_min(error, (-n, error)) AS top_error FROM errs GROUP BY host
)
SELECT a.host, count(*) AS attempts, count(*) FILTER (WHERE NOT a.downloaded) AS failures,
       count(DISTINCT a.id) AS episodes, any_value(t.top_error) AS top_error
FROM a LEFT JOIN top t ON t.host IS NOT DISTINCT FROM a.host
GROUP BY a.host
