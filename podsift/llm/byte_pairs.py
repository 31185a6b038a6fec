"""Byte-level BPE encoding and decoding as a tree reduction.

Token sequences of neighbouring texts form a monoid: a text is halved until
its parts are small, each part is encoded alone, and neighbours are joined by
encoding a window around their border anew.  The window grows until the tokens
outside it cannot change, so the result is the one that encoding the whole
text gives, and a text of any length costs time in proportion to its length.

Tokens outside the window are final when each of its edges is either

* a place where the split pattern always ends a match (anything but white
  space followed by white space), or
* inside a run of one kind of character, with the window's outermost token
  unchanged.  A sequence is the BPE encoding of a match exactly if every two
  neighbouring tokens are the encoding of their joined text; those pairs then
  hold on both sides of the edge.

A null text encodes to no tokens, as the empty text does.
"""

from __future__ import annotations

import base64
import hashlib
from functools import lru_cache

from pyspark.sql import DataFrame

from podsift.llm.common import per_document, vocabulary

# How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF_CHARS = 2048
LEAF_TOKENS = 4096
FIRST_WINDOW = 8


def _is_space(char: str) -> bool:
    """White space of the split pattern, which U+001C to U+001F aren't."""
    return char.isspace() and not "\x1c" <= char <= "\x1f"


def _kind(char: str) -> str:
    if _is_space(char):
        return "space"
    if char.isalpha():
        return "letter"
    return "number" if char.isnumeric() else "other"


class TreeCodec:
    """Encodes and decodes texts by halves."""

    def __init__(self, ranks_path: str, leaf_chars: int = LEAF_CHARS):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.leaf_chars = leaf_chars
        self.library = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self.library.encode_ordinary(text)
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= LEAF_TOKENS:
            return self.library.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The tokens of the joined text of two encoded neighbours."""
        if not left or not right:
            return left or right
        reach = FIRST_WINDOW
        while True:
            start = self._edge(left, len(left) - reach, -1)
            end = self._edge(right, reach, 1)
            window = b"".join(map(self.token_bytes.__getitem__, left[start:] + right[:end])).decode()
            middle = self.library.encode_ordinary(window)
            if (start == 0 or self._final(left, start, left[start] == middle[0])) and (
                end == len(right) or self._final(right, end, right[end - 1] == middle[-1])
            ):
                return left[:start] + middle + right[end:]
            reach *= 2

    def _edge(self, ids: list[int], at: int, step: int) -> int:
        """The nearest place from ``at`` outwards between two whole characters."""
        while 0 < at < len(ids) and self.token_bytes[ids[at]][0] & 0xC0 == 0x80:
            at += step
        return min(max(at, 0), len(ids))

    def _final(self, ids: list[int], at: int, unchanged: bool) -> bool:
        """Whether tokens beyond the edge before ``ids[at]`` are settled."""
        before, after = self._last_char(ids, at), self._first_char(ids, at)
        if _is_space(after) and not _is_space(before):
            return True
        return unchanged and _kind(before) == _kind(after)

    def _first_char(self, ids: list[int], at: int) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids[at : at + 4])).decode(errors="ignore")[:1]

    def _last_char(self, ids: list[int], at: int) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids[max(0, at - 4) : at])).decode(errors="ignore")[-1:]


@lru_cache(maxsize=1)
def _codec(ranks_path: str) -> TreeCodec:
    """One per Python worker."""
    return TreeCodec(ranks_path)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text."""

    def worker():
        codec = _codec(ranks_path)
        return lambda texts: [(codec.encode(t or ""),) for t in texts]

    return per_document(docs, ["doc_id"], "ids array<int>", worker)


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every whole text.

    Encodes and decodes in one pass, so that token ids never leave the task:
    the digests show that two corpora, or two versions of an encoder, agree.
    """

    def worker():
        codec = _codec(ranks_path)

        def digests(texts):
            for text in texts:
                ids = codec.encode(text or "")
                yield (
                    len(ids),
                    hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                    hashlib.sha256(codec.decode(ids)).hexdigest(),
                )

        return lambda texts: list(digests(texts))

    return per_document(docs, ["doc_id"], "n_tokens bigint, ids_sha256 string, decoded_sha256 string", worker)


def default_ranks(folder: str | None = None) -> str:
    return vocabulary("byte_bpe_50k.tiktoken", folder)
