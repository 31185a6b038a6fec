-- Per feed: catalogue size and outstanding work.
WITH visible AS (
  SELECT substr(path, length('file:/srv/episode-audio/') + 1) AS id
  FROM stored_objects
  WHERE starts_with(path, 'file:/srv/episode-audio/') AND length > 0
    AND strpos(substr(path, length('file:/srv/episode-audio/') + 1), '/') = 0
    AND substr(path, length('file:/srv/episode-audio/') + 1) <> ''
    AND NOT starts_with(substr(path, length('file:/srv/episode-audio/') + 1), '_')
    AND NOT starts_with(substr(path, length('file:/srv/episode-audio/') + 1), '.')
)
SELECT e.feed,
       count(*) AS episodes,
       count(*) FILTER (WHERE e.audiourl IS NOT NULL) AS with_audio,
       count(*) FILTER (WHERE e.audiourl IS NOT NULL AND v.id IS NULL) AS pending_downloads,
       count(*) FILTER (WHERE e.downloaded AND (e.transcription IS NULL OR e.transcription = 'null')) AS pending_transcriptions,
       count(*) FILTER (WHERE e.transcription IS NOT NULL AND e.transcription <> 'null') AS transcribed
FROM episodes e LEFT JOIN visible v ON v.id = e.id
GROUP BY e.feed
