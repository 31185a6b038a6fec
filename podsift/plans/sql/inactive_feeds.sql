-- Feeds with no episode in the year before 2026-12-31.
WITH f AS (SELECT feed, count(*) AS episodes, max(published) AS last_published FROM episodes GROUP BY feed)
SELECT feed, episodes, last_published,
       CAST(trunc((epoch_us(TIMESTAMPTZ '2026-12-31 00:00:00+00') - epoch_us(last_published)) / 86400000000.0) AS BIGINT) AS idle_days
FROM f
WHERE last_published IS NULL OR last_published < TIMESTAMPTZ '2026-12-31 00:00:00+00' - INTERVAL 365 DAY
