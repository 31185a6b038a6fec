-- Latest download outcome per id: largest run, a success wins, smallest error otherwise.
WITH last AS (SELECT id, max(run_id) AS run_id, count(*) AS attempts FROM downloads GROUP BY id),
r AS (
  SELECT d.id, bool_or(d.downloaded) AS ok, min(d.error) AS err
  FROM downloads d JOIN last l ON l.id = d.id AND l.run_id = d.run_id GROUP BY d.id
)
SELECT l.id, r.ok AS downloaded, l.run_id, CASE WHEN r.ok THEN NULL ELSE r.err END AS error, l.attempts
FROM last l JOIN r ON r.id = l.id
