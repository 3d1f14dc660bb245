"""SentencePiece encoding and decoding of merge-type (BPE) vocabularies.

The text is covered with the longest vocabulary matches found by Aho-Corasick.
A token may follow another only if merging their joined text gives exactly the
two back. Where no match fits, the last token gives way to the next shorter
one, and positions from which nothing fitted are remembered, so each is tried
once. The outcome equals merging by score without any merge queue.
"""

from __future__ import annotations

import codecs
import functools
import itertools
import math
import string
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

SPACE = "▁"

#: Words kept with their tokens, and tokens kept with the longest match that may
#: follow them, in each Python worker: about 40 MB when full.
CACHED_WORDS = 200_000
CACHED_PAIRS = 150_000

#: Longest word that is kept.
CACHED_CHARS = 32

#: Marks at the end of a word that are encoded apart from it if no piece spans the
#: place, so that a word is kept once whatever follows it.
MARKS = string.punctuation + "\n"

#: Texts whose tokens a Python worker holds at once.
TEXTS = 256

codecs.register_error("one mark a byte", lambda error: ("\ufffd", error.start + 1))


class PieceModel(dict):
    """A merge-type vocabulary, in which each character of a piece is a piece.
    As a dict it maps words, without the space before them, to their token ids
    (32-bit integers as bytes) and fills itself on first use. When it has half of
    CACHED_WORDS, these become the older half, from which words in use come back."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = library.get_piece_size()
        kinds = [(i, library.id_to_piece(i)) for i in range(self.size)]
        self.bytes_at = {int(p[1:-1], 16): i for i, p in kinds if library.is_byte(i)}
        self.ids = {p: i for i, p in kinds if not (
            library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))}
        if not set("".join(self.ids)) <= self.ids.keys():
            raise ValueError("the vocabulary lacks single characters that its pieces are merged from")
        self.texts = {i: p for p, i in self.ids.items()}
        self.scores = {p: library.get_score(i) for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.splits = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.unknown = library.unk_id()
        self.fits: dict[int, int] = {}
        self.closing = functools.lru_cache(1000)(self.packed)
        #: Neighbouring characters within pieces.
        self.joints = {a + b for p in self.ids for a, b in itertools.pairwise(p.replace(SPACE, " "))}
        #: The two parts that merging joins last, for pieces that it can reach.
        self.halves = {p: parts for p in self.ids if len(parts := self.merge(p, 2)) <= 2}
        self.automaton = ahocorasick.Automaton()
        #: The longest token at the start of each beginning of a piece.
        self.starts: dict[str, int] = {}
        for piece in sorted(self.halves):
            self.automaton.add_word(piece, self.ids[piece])
            token = -1
            for end in range(1, len(piece) + 1):
                token = self.ids[piece[:end]] if piece[:end] in self.halves else token
                self.starts[piece[:end]] = token
        #: The next shorter token that starts the same way, or -1.
        self.shorter = [self.match(self.texts.get(i, "")[:-1]) for i in range(self.size)]
        self.lengths = [len(self.texts.get(i, "")) for i in range(self.size)]
        self.prefixed = library.normalize("a") != "a"
        spec = ModelProto.FromString(model).normalizer_spec
        #: Spaces are marked and nothing else changes, so words can be read off the text.
        self.plain = (self.splits and spec.add_dummy_prefix and spec.escape_whitespaces
                      and not spec.remove_extra_whitespaces and not spec.precompiled_charsmap)
        self.output = [bytes([int(p[1:-1], 16)]) if library.is_byte(i) else b"" if library.is_control(i)
                       else library.decode([i]).encode() if library.is_unknown(i)
                       else p.replace(SPACE, " ").encode() for i, p in kinds]

    def merge(self, text: str, least: int = 1) -> list[str]:
        """Join the best-scored neighbours, leftmost first, until none fits or
        ``least`` parts are left."""
        parts, scores = list(text), self.scores
        joined = [scores.get(a + b) for a, b in zip(parts, parts[1:])]
        while True:
            best = max((x for x in joined if x is not None), default=None)
            if best is None or len(parts) <= least:
                return parts
            at = joined.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = scores.get(parts[at - 1] + parts[at])
            if at < len(joined):
                joined[at] = scores.get(parts[at] + parts[at + 1])

    def match(self, text: str) -> int:
        """The token of the longest match at the start of ``text``, or -1."""
        return self.starts.get(text[:self.automaton.longest_prefix(text)], -1)

    def compatible(self, a: str, b: str) -> bool:
        """Whether two pieces stay apart when their joined text is merged: their own
        merges are undone, latest first, and none of the parts that then meet may
        have been joined before."""
        scores, halves = self.scores, self.halves
        undone, right = -math.inf, False
        while True:
            across = scores.get(a + b)
            if across is not None and (across > undone or right and across == undone):
                return False
            if len(a) == len(b) == 1:
                return True
            # Of equal merges, the right one came later.
            right = len(a) == 1 or len(b) > 1 and scores[b] <= scores[a]
            if right:
                undone, b = scores[b], halves[b][0]
            else:
                undone, a = scores[a], halves[a][1]

    def fitting(self, left: int, token: int) -> int:
        """``token`` or the longest shorter one that may follow ``left``, or -1."""
        if len(self.fits) >= CACHED_PAIRS:
            self.fits.clear()
        key, before = left * self.size + token, self.texts[left]
        while token >= 0 and not self.compatible(before, self.texts[token]):
            token = self.shorter[token]
        self.fits[key] = token
        return token

    def encode_word(self, word: str) -> list[int]:
        """Token ids of normalised text, in time linear in its length."""
        prefix, starts, shorter, lengths = self.automaton.longest_prefix, self.starts, self.shorter, self.lengths
        fits, size, longest = self.fits, self.size, self.longest
        done: list[int] = []  # ids before the last character outside the vocabulary
        tokens: list[int] = []
        failed = bytearray(len(word) + 1)
        at, end = 0, len(word)
        while at < end:
            rest = word[at:at + longest]
            token = starts.get(rest[:prefix(rest)])
            if token is None:
                done += tokens + [self.bytes_at.get(b, self.unknown)
                                  for b in (word[at].encode() if self.bytes_at else b"?")]
                tokens = []
                at += 1
                continue
            while True:
                if tokens and token >= 0:
                    left = tokens[-1]
                    fit = fits.get(left * size + token)
                    token = self.fitting(left, token) if fit is None else fit
                if token < 0:
                    failed[at] = 1
                    left = tokens.pop()
                    at -= lengths[left]
                    token = shorter[left]
                elif failed[at + lengths[token]]:
                    token = shorter[token]
                else:
                    break
            tokens.append(token)
            at += lengths[token]
        return done + tokens

    def packed(self, word: str) -> bytes:
        """Token ids of a word as 32-bit integers; a space before it counts."""
        return array("i", self.encode_word(word.replace(" ", SPACE))).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(word) > CACHED_CHARS:
            return self.packed(" " + word)
        core = word.rstrip(MARKS)
        end = len(core)
        if 0 < end < len(word) and word[end - 1:end + 1] not in self.joints:
            return self[core] + self.closing(word[end:])
        ids = self.older.get(word) or self.packed(" " + word)
        if len(self) >= CACHED_WORDS // 2:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text as the library's ``encode`` gives them."""
        if not self.plain:
            return np.array(self.encode_word(self.library.normalize(text)), np.int32)
        return np.frombuffer(b"".join(map(self.__getitem__, words_of(text))), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of token ids as the library's ``decode`` gives it."""
        data = b"".join(map(self.output.__getitem__, ids))
        first = next((i for i in ids if not self.library.is_control(int(i))), None) if self.prefixed else None
        if first is not None and self.texts.get(first, "").startswith(SPACE):
            data = data[1:]
        return data.decode("utf-8", "one mark a byte")


def words_of(text: str) -> list[str]:
    """Cut at each space that follows another character; no token spans such a
    place. Further spaces of a run stay in front of the word after it."""
    if not text:
        return []
    words = text.replace(SPACE, " ").split(" ")
    if "" not in words:
        return words
    found, spaces = [], -1
    for word in words:
        spaces += 1
        if word:
            found.append(" " * spaces + word)
            spaces = -1
    return found if spaces < 0 else [*found, " " * spaces]


@functools.lru_cache(maxsize=2)
def _model(model: bytes) -> PieceModel:
    return PieceModel(model)


def round_trip(text: Column, model: bytes) -> Column:
    """Struct of each text's token ``ids``, without begin or end ids, and the
    ``decoded`` text they give back. ``model`` holds the bytes of a SentencePiece
    model file. A null text counts as empty: no ids and an empty text."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _model(model)
        for texts in _in_parts(batches):
            ids = [pieces.encode(text.as_py() or "") for text in texts]
            decoded = pa.array([pieces.decode(x.tolist()) for x in ids], pa.string())
            yield pa.StructArray.from_arrays([_lists(ids), decoded], names=["ids", "decoded"])

    return F.arrow_udf(run, "struct<ids: array<int>, decoded: string>")(text)


def encode(text: Column, model: bytes) -> Column:
    """The token ids of each text alone."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _model(model)
        for texts in _in_parts(batches):
            yield _lists([pieces.encode(text.as_py() or "") for text in texts])

    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of each list of token ids; a null list gives an empty text."""

    def run(lists: pa.Array) -> pa.Array:
        pieces = _model(model)
        return pa.array([pieces.decode(x.values.to_pylist() if x.is_valid else []) for x in lists], pa.string())

    return F.arrow_udf(run, "string")(ids)


def _in_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same rows, TEXTS at a time, so that only their tokens are in memory."""
    for batch in batches:
        for start in range(0, len(batch), TEXTS):
            yield batch[start:start + TEXTS]


def _lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))
