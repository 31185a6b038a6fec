"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podsift.llm import near_duplicates, packing, personal_data, quality, repeats
from podsift.llm.common import DOCUMENT_COLUMNS, read_documents, row_key
from podsift.session import scratch_dir

# Of stretches of 51 words of prose, 99 in 100 are at least this long.
PASSAGE_BYTES = 250


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    keyed = docs.select(*DOCUMENT_COLUMNS).withColumn("row", row_key())
    judged = quality.judge_documents(keyed, quality.default_model(), ["row"])
    rejected = judged.where(~F.col("kept")).select("row").distinct()
    return keyed.join(rejected, "row", "left_anti").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.first_of_each_group(docs.select(*DOCUMENT_COLUMNS)).select(*DOCUMENT_COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that occur elsewhere.

    A character that a cut leaves incomplete goes too.
    """
    cut = repeats.without_repeats(docs, ["doc_id", "lang", "source"], PASSAGE_BYTES, whole_characters=True)
    text = F.col("kept_bytes").cast("string")
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).select(*DOCUMENT_COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    redacted = personal_data.redact(docs.select(*DOCUMENT_COLUMNS))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens laid out in training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables.

    Every stage is written to the cluster's shared folder and read again, so a
    lost executor repeats one stage at most.
    """
    docs = read_documents(spark, tables_dir)
    for _, stage in STAGES:
        path = scratch_dir(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
