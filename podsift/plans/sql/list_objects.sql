-- Stored episode audio directly under the store root, visible to a listing.
SELECT substr(path, length('file:/srv/episode-audio/') + 1) AS id, path, length, modificationTime
FROM stored_objects
WHERE starts_with(path, 'file:/srv/episode-audio/')
  AND substr(path, length('file:/srv/episode-audio/') + 1) <> ''
  AND strpos(substr(path, length('file:/srv/episode-audio/') + 1), '/') = 0
  AND length > 0
  AND NOT starts_with(substr(path, length('file:/srv/episode-audio/') + 1), '_')
  AND NOT starts_with(substr(path, length('file:/srv/episode-audio/') + 1), '.')
