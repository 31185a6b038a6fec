-- Share of dated episodes with a finished transcript, per feed and month.
SELECT feed, date_trunc('month', published) AS month, count(*) AS episodes,
       count(*) FILTER (transcription IS NOT NULL AND transcription <> 'null') AS transcribed,
       count(*) FILTER (transcription IS NOT NULL AND transcription <> 'null') / count(*) AS share
FROM episodes WHERE published IS NOT NULL GROUP BY ALL
