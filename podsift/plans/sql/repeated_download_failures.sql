-- Episodes failing in three or more runs with no success.
WITH per_id AS (
  SELECT id, bool_or(downloaded) AS ever_ok,
         count(DISTINCT run_id) FILTER (WHERE NOT downloaded) AS failed_runs,
         max(run_id) FILTER (WHERE NOT downloaded) AS last_run
  FROM downloads GROUP BY id
)
SELECT p.id, e.audiourl, p.failed_runs, p.last_run,
       (SELECT min(d.error) FROM downloads d
        WHERE d.id = p.id AND d.run_id = p.last_run AND NOT d.downloaded) AS last_error
FROM per_id p JOIN episodes e ON e.id = p.id
WHERE NOT p.ever_ok AND p.failed_runs >= 3
