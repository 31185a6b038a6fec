"""Column expressions shared by the jobs; all run inside the JVM."""
from podsift.functions.state import (
    effective_transcript,
    has_transcript,
    is_pending_transcription,
)
from podsift.functions.text import normalized_query, strip_ws, tokens
from podsift.functions.urls import url_host

__all__ = [
    "effective_transcript",
    "has_transcript",
    "is_pending_transcription",
    "normalized_query",
    "strip_ws",
    "tokens",
    "url_host",
]
