"""podsift: a podcast catalogue on Spark.

Feeds are parsed into an episode index, missing audio is downloaded, stored
audio is decoded, split and recognised, and transcripts are searched with
BM25.  Every job is a DataFrame plan; Python touches rows only to fetch,
decode, measure audio frames and recognise speech.
"""

__version__ = "0.1.0"
