-- Per feed: publication-to-discovery delay, lower median, maximum, late share.
WITH d AS (
  SELECT feed, CAST(trunc((epoch_us(fetched_at) - epoch_us(published)) / 1000000.0) AS BIGINT) AS delay
  FROM episodes WHERE published IS NOT NULL
), r AS (
  SELECT feed, delay, row_number() OVER (PARTITION BY feed ORDER BY delay) - 1 AS pos,
         count(*) OVER (PARTITION BY feed) AS n
  FROM d
)
SELECT feed, any_value(n) AS n,
       max(delay) FILTER (WHERE pos = (n - 1) // 2) AS median_delay_s,
       max(delay) AS max_delay_s,
       count(*) FILTER (WHERE delay > 86400) / count(*) AS late_share
FROM r GROUP BY feed
