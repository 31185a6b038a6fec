-- Per transcription run: updates, failures, ids and unknown ids.
SELECT t.run_id, count(*) AS updates, count(*) FILTER (WHERE t.status = 1) AS failures,
       count(DISTINCT t.id) AS ids,
       count(DISTINCT t.id) FILTER (WHERE t.id NOT IN (SELECT id FROM episodes)) AS unknown_ids
FROM transcripts t GROUP BY t.run_id
