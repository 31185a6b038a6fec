-- Store usage per feed; objects of no episode under feed NULL.
WITH visible AS (
  SELECT substr(path, length('file:/srv/episode-audio/') + 1) AS id, length, modificationTime
  FROM stored_objects
  WHERE starts_with(path, 'file:/srv/episode-audio/') AND length > 0
    AND strpos(substr(path, length('file:/srv/episode-audio/') + 1), '/') = 0
    AND substr(path, length('file:/srv/episode-audio/') + 1) <> ''
    AND NOT starts_with(substr(path, length('file:/srv/episode-audio/') + 1), '_')
    AND NOT starts_with(substr(path, length('file:/srv/episode-audio/') + 1), '.')
)
SELECT e.feed, count(*) AS objects, sum(v.length) AS bytes, max(v.modificationTime) AS last_modified
FROM visible v LEFT JOIN episodes e ON e.id = v.id
GROUP BY e.feed
