"""Token counts from a finite-state transducer compiled from a BPE vocabulary.

The transducer reads a text character by character.  A state holds, for every
suffix of what was read that a vocabulary piece could still continue, the
token before that suffix and how many tokens earlier it lies; a transition is
annotated with the change in the number of tokens.  That is enough to follow
BPE exactly, because a sequence of tokens is the encoding of a text exactly if
every two neighbours are the encoding of their joined text, so one piece at
most can end at each character.  States are built when first met.

Between two characters that no piece holds side by side (a word's end and the
next space) every state leads to the same one.  A chunk of text is therefore a
small state map: the characters up to its first such place, and a fixed count
and end state for the rest.  State maps compose associatively, so a long text
is counted in chunks whose maps are combined by a scan, cut anywhere.

A null text has no tokens, as the empty text does.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame

from podsift.llm.common import per_document, vocabulary

SPACE = "▁"
CHUNK_CHARS = 1 << 16
# Words, pairs and states that a worker remembers of each; beyond it they are built anew.
MEMORY_ENTRIES = 400_000


class State:
    """A state and the transitions found so far: character -> (state, change)."""

    __slots__ = ("open", "moves")

    def __init__(self, open: tuple):
        self.open = open
        self.moves: dict[str, tuple[State, int]] = {}


class StateMap(NamedTuple):
    """What a chunk does to the state it is entered in.

    ``head`` depends on that state.  Behind it the chunk adds ``count`` tokens
    and ends in ``end``; ``end`` is None if the whole chunk is head.
    """

    head: str
    count: int
    end: State | None


# Nothing read yet, or nothing that a later character could still change.
NOTHING_OPEN = (("", "", 0),)


class Transducer:
    def __init__(self, model_path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.score = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self.prefixes = {p[:n] for p in self.score for n in range(1, len(p))}
        self.touching = {p[i : i + 2] for p in self.score for i in range(len(p) - 1)}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.start = State(NOTHING_OPEN)
        self.states = {NOTHING_OPEN: self.start}
        self.words: dict[str, int] = {}

    def merge(self, text: str) -> list[str]:
        """BPE of a few characters: join the best pair until none is left."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, float("-inf")) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == float("-inf"):
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def neighbours(self, before: str, piece: str) -> bool:
        """Whether BPE keeps these two tokens apart, and each of them whole."""
        key = (before, piece)
        if key not in self.pairs:
            if len(self.pairs) > MEMORY_ENTRIES:
                self.pairs.clear()
            self.pairs[key] = self.merge(before + piece) == [p for p in key if p]
        return self.pairs[key]

    def step(self, state: State, char: str) -> tuple[State, int]:
        """The state after ``char`` and the change in the number of tokens."""
        if char not in self.score:  # its UTF-8 bytes become tokens
            return self.start, len(char.encode())
        ended = next(
            (suffix + char, back)
            for suffix, before, back in state.open
            if suffix + char in self.score and self.neighbours(before, suffix + char)
        )
        piece, back = ended
        change = 1 - back
        open_ends = tuple((s + char, b, n + change) for s, b, n in state.open if s + char in self.prefixes)
        after = (*open_ends, ("", piece, 0))
        return self.states.setdefault(after, State(after)), change

    def run(self, state: State, text: str, last: str = "") -> tuple[State, int]:
        """Read ``text`` from ``state``, entered after the character ``last``."""
        total = 0
        for char in text:
            if last + char not in self.touching:
                state = self.start
            move = state.moves.get(char)
            if move is None:
                move = state.moves[char] = self.step(state, char)
            state, change = move
            total += change
            last = char
        return state, total

    def count_word(self, word: str) -> int:
        """Tokens of a run that starts where no piece reaches across."""
        count = self.words.get(word)
        if count is None:
            if len(self.words) > MEMORY_ENTRIES:
                self.words.clear()
            if len(self.states) > MEMORY_ENTRIES:
                self.start.moves.clear()
                self.states = {NOTHING_OPEN: self.start}
            count = self.words[word] = self.run(self.start, word)[1]
        return count

    def state_map(self, chunk: str) -> StateMap:
        """``chunk`` has its spaces replaced by the vocabulary's space sign."""
        border = re.search(f"(?<=[^{SPACE}]){SPACE}", chunk)
        if border is None:
            return StateMap(chunk, 0, None)
        runs = re.findall(f"{SPACE}+[^{SPACE}]*", chunk[border.start() :])
        end, count = self.run(self.start, runs.pop())
        return StateMap(chunk[: border.start()], count + sum(map(self.count_word, runs)), end)

    def compose(self, a: StateMap, b: StateMap, last: str) -> StateMap:
        """``a`` and then ``b``; ``last`` is the character before ``b``."""
        if a.end is None:
            return StateMap(a.head + b.head, b.count, b.end)
        state, count = self.run(a.end, b.head, last)
        return StateMap(a.head, a.count + count + b.count, state if b.end is None else b.end)

    def scan(self, chunks: list[str]) -> StateMap:
        """The state map of consecutive chunks, combined pairwise level by level."""
        maps = [(self.state_map(c), c[-1:]) for c in chunks]
        while len(maps) > 1:
            pairs = [
                (self.compose(a, b, last), end) for (a, last), (b, end) in zip(maps[::2], maps[1::2])
            ]
            maps = pairs + maps[len(maps) - len(maps) % 2 :]
        return maps[0][0]

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        whole = self.scan([text[i : i + chunk_chars] for i in range(0, len(text), chunk_chars)])
        return self.run(self.start, whole.head)[1] + whole.count


@lru_cache(maxsize=1)
def _compiled(model_path: str) -> Transducer:
    """One per Python worker, which keeps its states from task to task."""
    return Transducer(model_path)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every whole text."""

    def worker():
        transducer = _compiled(model_path)

        def counts(text):
            n = transducer.count(text)
            return len(text.encode()), n, n > limit

        return lambda texts: [counts(t or "") for t in texts]

    return per_document(docs, ["doc_id"], "n_bytes bigint, n_tokens bigint, over_limit boolean", worker)


def default_model(folder: str | None = None) -> str:
    return vocabulary("piece_bpe_32k.model", folder)
