-- Episodes with an audio URL and no stored object.
WITH stored AS (
  SELECT substr(path, length('file:/srv/episode-audio/') + 1) AS id
  FROM stored_objects
  WHERE starts_with(path, 'file:/srv/episode-audio/') AND length > 0
)
SELECT e.id, e.feed, e.audiourl
FROM episodes e
WHERE e.audiourl IS NOT NULL
  AND e.id NOT IN (SELECT id FROM stored WHERE id <> '' AND strpos(id, '/') = 0
                   AND NOT starts_with(id, '_') AND NOT starts_with(id, '.'))
