-- Episodes, downloaded and transcribed per feed and UTC month, last ten years.
SELECT feed, date_trunc('month', published) AS month,
       count(*) AS episodes,
       count(*) FILTER (WHERE downloaded) AS downloaded,
       count(*) FILTER (WHERE transcription IS NOT NULL AND transcription <> 'null') AS transcribed
FROM episodes
WHERE published BETWEEN TIMESTAMPTZ '2016-12-31 00:00:00+00' AND TIMESTAMPTZ '2026-12-31 00:00:00+00'
GROUP BY 1, 2
