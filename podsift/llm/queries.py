"""Corpus queries over a folder of tables, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podsift.llm import (
    byte_pairs,
    credentials,
    fingerprints,
    language,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeats,
    token_counts,
    toxicity,
)
from podsift.llm.common import read_documents
from podsift.sources.sinks import stored


def tokenizer_fertility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether the quality rules keep it."""
    judged = quality.judge_documents(read_documents(spark, tables_dir), quality.default_model())
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))


def encode_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text they decode to."""
    return byte_pairs.round_trip_digests(read_documents(spark, tables_dir), byte_pairs.default_ranks())


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4096-token context."""
    return token_counts.count_tokens(read_documents(spark, tables_dir), token_counts.default_model())


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash and the group of near-duplicates it belongs to."""
    groups = near_duplicates.near_duplicate_groups(read_documents(spark, tables_dir))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the labelled ones.

    ``held_out`` marks the last fifth, on which accuracy can be measured.
    """
    docs = read_documents(spark, tables_dir).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    )
    dictionaries = language.learn_dictionaries(docs.where(~F.col("held_out")))
    return language.identify_languages(docs, dictionaries, ["doc_id", "held_out"])


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    packed = packing.pack_documents(read_documents(spark, tables_dir), packing.default_tokenizer())
    return packed.drop("ids")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when repeated passages of 400 bytes are removed."""
    cut = repeats.without_repeats(read_documents(spark, tables_dir), ["doc_id"])
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).cast("bigint").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def minhash_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    The edit replaces the last quarter of a text by the start of the next
    document, which shows how likeness falls as shared text shrinks.
    """
    pairs = fingerprints.with_next_text(read_documents(spark, tables_dir))
    n_chars = F.length("text")
    edited = F.concat(
        F.expr("substring(text, 1, length(text) - length(text) div 4)"),
        F.expr("substring(next_text, 1, length(text) div 4)"),
    )
    # An id and its text, because rows may share or lack an id.
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    next_key = F.struct(F.col("next_id").alias("doc_id"), F.xxhash64("next_text").alias("text_hash"))
    prints = pairs.select(
        "doc_id", "text", key.alias("key"), next_key.alias("next_key"), n_chars.cast("bigint").alias("n_chars"),
        edited.alias("edited"),
    )
    prints = fingerprints.with_fingerprint(prints, "text", "own")
    prints = fingerprints.with_fingerprint(prints, "edited", "changed").select(
        "doc_id", "key", "next_key", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "own", "changed"
    )
    prints = stored(prints, "fingerprints")
    following = prints.select(F.col("key").alias("next_key"), F.col("own").alias("next_own")).dropDuplicates(["next_key"])
    return prints.join(following, "next_key").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.packed(F.col("own")).alias("fingerprint"),
        fingerprints.packed(F.col("changed")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("next_own")).alias("near_next"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and places of the certain kinds, and all spans."""
    found = personal_data.find_personal_data(read_documents(spark, tables_dir))

    def count(number: int, kind: str):
        return F.size(F.filter("certain", lambda s: s["kind"] == number)).cast("bigint").alias(f"n_{kind}")

    counts = [count(n, kind) for n, kind in enumerate(personal_data.KINDS)]
    certain, everything = (personal_data.written(F.col(c)) for c in ("certain", "spans"))
    return found.select("doc_id", *counts, F.sha2(certain, 256).alias("base_sha256"), everything.alias("spans"))


def toxic_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document, learnt from the labelled ones."""
    docs = read_documents(spark, tables_dir)
    labels = spark.read.schema("doc_id bigint, quality bigint, toxic bigint").parquet(f"{tables_dir}/labels.parquet")
    return toxicity.severity(docs, toxicity.learn(docs, labels))


def credential_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts and places of the certain kinds, and all spans.

    A document's source owns it; ``n_live`` counts the spans whose value few owners hold.
    """
    found = credentials.find_credentials(read_documents(spark, tables_dir))

    def count(number: int, kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("bigint").alias(f"n_{kind}")

    counts = [count(n, kind) for n, kind in enumerate(credentials.KINDS)]
    certain = credentials.written(F.filter("spans", lambda s: s["kind"] < len(credentials.KINDS)))
    live = F.filter("spans", lambda s: s["owners"] <= credentials.MOST_OWNERS)
    return found.select(
        "doc_id", *counts, F.sha2(certain, 256).alias("base_sha256"), credentials.written(F.col("spans")).alias("spans"),
        F.size(live).cast("bigint").alias("n_live"),
    )
