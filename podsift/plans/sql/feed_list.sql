-- Distinct cleaned feed URLs, each polled hourly.
SELECT DISTINCT regexp_replace(line, '^[\s\x00-\x20]+|[\s\x00-\x20]+$', '', 'g') AS feed, 3600 AS interval_s
FROM feed_urls
WHERE regexp_replace(line, '^[\s\x00-\x20]+|[\s\x00-\x20]+$', '', 'g') <> ''
