"""Speech recognition over audio pieces, with a pluggable recogniser.

A recogniser factory is called once per task (models are costly to load);
the recogniser it returns maps one piece of mono 16 kHz 16-bit PCM to text
and raises when it cannot.  A failure becomes ``ok = false`` on that piece
only.  A recogniser that cannot even be built fails the job, so a missing
library never turns silently into a transcript of markers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

Recognizer = Callable[[bytes], str]
RecognizerFactory = Callable[[], Recognizer]

# Tasks per core at most; more of them only cost scheduling.
WAVES = 16


def sphinx_recognizer() -> Recognizer:
    """CMU Sphinx through the SpeechRecognition package, if installed."""
    import speech_recognition as sr

    r = sr.Recognizer()

    def recognize(pcm: bytes) -> str:
        return r.recognize_sphinx(sr.AudioData(pcm, 16_000, 2))

    return recognize


def _recognize_batches(key: str, factory: RecognizerFactory):
    out = pa.schema(
        [(key, pa.string()), ("chunk_no", pa.int32()), ("text", pa.string()), ("ok", pa.bool_())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recognize = factory()
        for batch in batches:
            keys = batch.column(key).to_pylist()
            nos = batch.column("chunk_no").to_pylist()
            pcms = batch.column("pcm")
            texts, oks = [], []
            for i in range(len(keys)):
                try:
                    texts.append(recognize(pcms[i].as_py() or b""))
                    oks.append(True)
                except Exception:
                    texts.append(None)
                    oks.append(False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), pa.array(nos, pa.int32()), pa.array(texts, pa.string()),
                 pa.array(oks, pa.bool_())],
                schema=out,
            )

    return run


def recognize_chunks(pieces: DataFrame, factory: RecognizerFactory, key: str = "path") -> DataFrame:
    """(key, chunk_no, text, ok) for every (key, chunk_no, pcm) piece."""
    schema = f"{key} string, chunk_no int, text string, ok boolean"
    return pieces.select(key, "chunk_no", "pcm").mapInArrow(_recognize_batches(key, factory), schema)


def spread_work(df: DataFrame, partitions: int) -> DataFrame:
    """Spread costly rows over ``partitions`` tasks, as far as the cluster can use them.

    Recognition costs CPU per row, not bytes, so rows are dealt round-robin
    rather than left in the few partitions their bytes would fill.
    """
    useful = WAVES * df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(1, min(int(partitions), useful)))
