-- Episodes whose search postings change when the transcript log is applied.
WITH log AS (
  SELECT id, run_id, nullif(transcription, 'null') AS transcription FROM transcripts WHERE status = 0
), ranked AS (
  SELECT id, transcription,
         row_number() OVER (PARTITION BY id ORDER BY run_id DESC, transcription DESC NULLS LAST) AS place
  FROM log
), texts AS (
  SELECT e.id, nullif(e.transcription, 'null') AS before,
         CASE WHEN r.id IS NULL THEN nullif(e.transcription, 'null') ELSE r.transcription END AS after
  FROM episodes e LEFT JOIN ranked r ON r.id = e.id AND r.place = 1
), words AS (
  SELECT id, list_sort(regexp_extract_all(lower(coalesce(before, '')), '[\p{L}\p{N}]+')) AS old,
         list_sort(regexp_extract_all(lower(coalesce(after, '')), '[\p{L}\p{N}]+')) AS new
  FROM texts
)
SELECT id, CASE WHEN len(old) = 0 THEN 'added' WHEN len(new) = 0 THEN 'removed' ELSE 'replaced' END AS change,
       CAST(len(old) AS INTEGER) AS old_dl, CAST(len(new) AS INTEGER) AS new_dl
FROM words WHERE old <> new
