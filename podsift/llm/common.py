"""What the corpus operators share: reading documents and running per-document Python.

Documents are rows of ``doc_id bigint, text string, lang string, source string,
n_chars bigint``.  Operators read only the columns they name, so extra columns
never disturb them; where an operator keeps the input's columns beside its
results, a result replaces an input column of the same name.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from podsift.session import ship_package

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Python sees at most this many characters of text at once, or one whole text.
SLICE_CHARS = 4_000_000


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def row_key() -> Column:
    """What a document's row holds, short enough to join by.

    A struct is never NULL, so rows without a ``doc_id`` find each other too;
    they sort last.
    """
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "lang", "source", F.md5("text").alias("text"))


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer's file; the folder defaults to $TOKENIZER_DIR.

    Every machine that runs tasks must hold the folder.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds a bounded amount of text."""
    sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
    start = held = 0
    for i, n in enumerate(sizes):
        if held and held + n > SLICE_CHARS:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += int(n)
    if start < batch.num_rows:
        yield batch.slice(start)


def per_document(
    docs: DataFrame,
    keep: list[str],
    results: str,
    worker: Callable[[], Callable[..., list[tuple]]],
    inputs: tuple[str, ...] = ("text",),
) -> DataFrame:
    """``docs``' columns ``keep`` plus the columns ``results`` (a DDL string).

    ``worker()`` runs once per task and returns a function that takes one
    Python list per column of ``inputs`` and returns one tuple per document.
    The first of ``inputs`` is the text that bounds how much is taken at once.
    """
    ship_package(docs.sparkSession)
    made = StructType.fromDDL(results)
    read = list(dict.fromkeys([*keep, *inputs]))
    source = docs.select(*read)
    kept = [f for f in source.schema if f.name in keep and f.name not in made.names]
    names = [f.name for f in kept]
    types = [to_arrow_type(f.dataType) for f in made]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = worker()
        for whole in batches:
            for batch in text_slices(whole, inputs[0]):
                rows = step(*(batch.column(c).to_pylist() for c in inputs))
                columns = zip(*rows) if rows else ((),) * len(types)
                new = [pa.array(list(c), t) for c, t in zip(columns, types)]
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in names] + new, names + made.names)

    return source.mapInArrow(run, StructType([*kept, *made.fields]))
