"""Packing documents into fixed-length training sequences along a Hilbert curve.

Documents that follow each other in a sequence should be alike, so that a model
reads related text in one context.  A document's tokens are hashed into a
vector, the vector is projected to a few dimensions, and its place on the
Hilbert curve through that space is its sort key: neighbours on the curve are
neighbours in space.  The corpus is range-sorted by that key, and each range is
laid out end to end and cut every ``SEQUENCE_TOKENS`` tokens.  Only the last
sequence of a range is padded.

Copies share a key, so the document's id takes part in the sort, and a large
group of copies spreads over as many ranges as it needs.

A null text is empty and still carries its end token.  An empty table gives no
sequences.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from podsift.llm.common import per_document, vocabulary
from podsift.session import shared_dir, ship_package

SEQUENCE_TOKENS = 4096
END_TOKEN = 2

VECTOR_BUCKETS = 256
DIMENSIONS = 4
BITS = 12
# Words whose ids a worker remembers; beyond it they are looked up anew.
MEMORY_WORDS = 600_000
# Words that are encoded together when they are new.
NEW_WORDS = 4096


class WordTokenizer:
    """Ids of a BPE vocabulary whose words end with a sign of their own.

    No token reaches across white space, so a text's ids are those of its
    words, and each distinct word is encoded once.  Encoding new words uses a
    faster library with the same merges: a byte that ends every word stands for
    the vocabulary's end sign.  Words that hold that byte or the text of a
    special token are left to the vocabulary's own library.
    """

    END = "\0"

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        self.library = Tokenizer.from_file(path)
        model = described["model"]
        suffix = model["end_of_word_suffix"]
        to_byte = _byte_letters()

        def as_bytes(token: str) -> bytes:
            ends = len(token) > len(suffix) and token.endswith(suffix)
            letters = token[: -len(suffix)] if ends else token
            return bytes(to_byte[c] for c in letters) + self.END.encode() * ends

        # The order in which pairs merge: a word's last byte and its end first.
        singles = [bytes([b]) for b in range(256)]
        merges = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
        order = dict.fromkeys([*singles, *(b + self.END.encode() for b in singles[1:])])
        order.update(dict.fromkeys(as_bytes(a + b) for a, b in merges))
        ranks = {token: rank for rank, token in enumerate(order)}
        self.fast = tiktoken.Encoding(
            "words", pat_str=f"[^{self.END}]+{self.END}", mergeable_ranks=ranks, special_tokens={}
        )
        ids = {as_bytes(token): i for token, i in model["vocab"].items()}
        self.ids = np.array([ids.get(token, 0) for token in ranks], dtype=np.uint16)
        self.ends = np.array([token.endswith(self.END.encode()) for token in ranks])
        # The vocabulary's own split, for words of ASCII and Latin-1 letters.
        self.plain = re.compile("[!-~À-ÖØ-öø-ÿ]*")
        self.parts = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^0-9a-zß-öø-ÿ]+")
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text, without special tokens around them."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > MEMORY_WORDS:
            self.known.clear()
        new = list({word for words in split for word in words if word not in self.known})
        for at in range(0, len(new), NEW_WORDS):
            self._learn(new[at : at + NEW_WORDS])
        look_up = self.known.__getitem__
        return [np.frombuffer(b"".join(map(look_up, words)), dtype=np.uint16) for words in split]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words; those of plain letters take the fast way."""
        plain = [w for w in words if self.plain.fullmatch(w) and "<|" not in w]
        parts = [self.parts.findall(w.lower()) for w in plain]
        joined = "".join(part + self.END for found in parts for part in found)
        ranks = np.array(self.fast.encode_ordinary(joined), dtype=np.int64)
        ids = self.ids[ranks]
        ends = np.concatenate(([0], np.flatnonzero(self.ends[ranks]) + 1))
        at = 0
        for word, found in zip(plain, parts):
            self.known[word] = ids[ends[at] : ends[at + len(found)]].tobytes()
            at += len(found)
        others = list(set(words) - set(plain))
        for word, encoding in zip(others, self.library.encode_batch(others, add_special_tokens=False)):
            self.known[word] = np.array(encoding.ids, dtype=np.uint16).tobytes()


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable}
    others = (b for b in range(256) if b not in set(printable))
    return letters | {chr(256 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One per Python worker."""
    return WordTokenizer(path)


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of points with integer coordinates.

    ``points`` has one row per point, with coordinates below ``2 ** bits``.
    Follows Skilling's transform, for all points at once.
    """
    x = points.T.astype(np.int64).copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(n):
            flip = (x[i] & bit) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(flip, below, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[n - 1] & (1 << level), (1 << level) - 1, 0)
    x ^= turned
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> level & 1)
    return key


def curve_keys(token_ids: list[np.ndarray]) -> np.ndarray:
    """The Hilbert key of each document's hashed and projected tokens."""
    mix = np.arange(1 << 16, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(56)
    bucket = (mix % VECTOR_BUCKETS).astype(np.int64)
    directions = np.random.default_rng(0).standard_normal((VECTOR_BUCKETS, DIMENSIONS))
    vectors = np.array([np.bincount(bucket[ids], minlength=VECTOR_BUCKETS) for ids in token_ids], dtype=float)
    vectors = np.sqrt(vectors.reshape(-1, VECTOR_BUCKETS))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    # Projections of unit vectors are near zero; tanh spreads them evenly enough.
    places = (np.tanh(vectors @ directions) + 1) / 2
    return hilbert_key(np.minimum((places * (1 << BITS)).astype(np.int64), (1 << BITS) - 1))


def tokenized_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, curve_key, ids): two bytes per id, the end token included."""

    def worker():
        tokenizer = _tokenizer(tokenizer_path)
        end = np.array([END_TOKEN], dtype=np.uint16)

        def batch(texts):
            ids = [np.concatenate((found, end)) for found in tokenizer.encode([t or "" for t in texts])]
            return [(key, found.tobytes()) for key, found in zip(curve_keys(ids).tolist(), ids)]

        return batch

    return per_document(docs, ["doc_id"], "curve_key bigint, ids binary", worker)


PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def pack_documents(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document in a sequence.

    ``start`` counts the document's ids before the piece and ``offset`` those
    of the sequence before it; ``ids`` holds the piece's ids, two bytes each.
    Sequence ids are unique; those of a range are consecutive.
    """
    ship_package(docs.sparkSession)
    shared_dir(docs.sparkSession)

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sequence, offset = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            rows = []
            for doc_id, data in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                ids, start = np.frombuffer(data.as_buffer(), dtype=np.uint16), 0
                while start < len(ids):
                    piece = ids[start : start + sequence_tokens - offset]
                    crc = zlib.crc32(piece.astype("<u4").tobytes())
                    rows.append((doc_id, start, len(piece), crc, len(ids), sequence, offset, piece.tobytes()))
                    start += len(piece)
                    offset += len(piece)
                    if offset == sequence_tokens:
                        sequence, offset = sequence + 1, 0
            names = [f.split()[0] for f in PIECES.split(", ")]
            kinds = [pa.int64()] * 7 + [pa.binary()]
            columns = [pa.array(list(c), kind) for c, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns, names)

    tokens = tokenized_documents(docs, tokenizer_path).checkpoint()
    in_order = tokens.repartitionByRange("curve_key", "doc_id").sortWithinPartitions("curve_key", "doc_id")
    return in_order.select("doc_id", "ids").mapInArrow(lay_out, PIECES)


def default_tokenizer(folder: str | None = None) -> str:
    return vocabulary("word_bpe_49k.json", folder)
