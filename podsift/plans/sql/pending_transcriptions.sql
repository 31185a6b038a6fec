-- Downloaded episodes whose transcript is NULL or the string 'null'.
SELECT id, feed FROM episodes
WHERE downloaded AND (transcription IS NULL OR transcription = 'null')
