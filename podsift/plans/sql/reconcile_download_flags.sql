-- Episodes whose downloaded flag disagrees with the store.
WITH stored AS (
  SELECT DISTINCT substr(path, length('file:/srv/episode-audio/') + 1) AS id
  FROM stored_objects
  WHERE starts_with(path, 'file:/srv/episode-audio/') AND length > 0
), visible AS (
  SELECT id FROM stored WHERE id <> '' AND strpos(id, '/') = 0
    AND NOT starts_with(id, '_') AND NOT starts_with(id, '.')
), flagged AS (
  SELECT e.id, e.downloaded, v.id IS NOT NULL AS has_object
  FROM episodes e LEFT JOIN visible v ON v.id = e.id
)
SELECT id, downloaded, has_object,
       CASE WHEN has_object AND NOT coalesce(downloaded, false) THEN 'mark_downloaded'
            ELSE 'redownload' END AS action
FROM flagged
WHERE (has_object AND NOT coalesce(downloaded, false)) OR (NOT has_object AND coalesce(downloaded, false))
