-- Polls and failed polls per feed and UTC hour.
SELECT feed, date_trunc('hour', fetched_at) AS hour, count(*) AS polls,
       count(*) FILTER (WHERE status IS NULL OR status NOT BETWEEN 200 AND 299 OR body IS NULL) AS failed
FROM feed_bodies GROUP BY 1, 2
