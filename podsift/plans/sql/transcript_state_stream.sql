-- Latest successful transcript and failure count per id.
WITH ids AS (SELECT id, count(*) FILTER (WHERE status = 1) AS failures FROM transcripts GROUP BY id),
ok AS (SELECT id, max(run_id) AS run_id FROM transcripts WHERE status = 0 GROUP BY id),
txt AS (
  SELECT t.id, max(t.transcription) AS transcription
  FROM transcripts t JOIN ok ON ok.id = t.id AND ok.run_id = t.run_id AND t.status = 0 GROUP BY t.id
)
SELECT ids.id, nullif(txt.transcription, 'null') AS transcription, ok.run_id, ids.failures
FROM ids LEFT JOIN ok ON ok.id = ids.id LEFT JOIN txt ON txt.id = ids.id
