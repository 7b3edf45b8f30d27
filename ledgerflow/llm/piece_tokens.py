"""Token ids by a SentencePiece vocabulary of the merging (BPE) kind, and text from ids.

Merging gives every prefix of a text one last piece, and a piece fits behind a prefix
if and only if merging would leave it and the prefix's last piece side by side.  So one pass of an
automaton over the text finds all pieces that end at each place, a test of two neighbours
tells which of them is the last one there, and the ids are read off from the end
backwards.  The time taken grows with the length of the text only, also
without any space in it.

Defined results for odd rows: a null text is empty, and an empty text has just the begin
and end ids; characters outside the vocabulary become one id for each of their bytes;
rows that repeat a ``doc_id`` or lack one are encoded each.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections import ChainMap
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from math import inf
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import documents

VOCABULARY = "piece_bpe_32k.model"
SPACE = "\u2581"
#: A worker remembers the ids of about twice so many words of at most ``SHORT`` characters, and for
#: up to ``2 ** PAIR_BITS`` pairs of pieces whether they can be neighbours.
KNOWN_WORDS, SHORT, PAIR_BITS = 150_000, 60, 20
#: Stands for the start of a word, and for a character that no piece has: any piece can follow.
NONE = -1

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Piece(NamedTuple):
    """Of two merges, that of the lower ``turn`` goes first. The halves are what merging joins
    last to give this piece, both empty for a single character."""

    number: int
    turn: float
    halves: tuple[str, str]


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """All pieces that merging can give, by their text, and what each id stands for in a text, as bytes."""

    pieces: dict[str, Piece]
    surface: list[bytes]
    begin: int
    end: int
    first_byte: int


def read_vocabulary(model_file: str) -> Vocabulary:
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    numbers, surface = {}, []
    for i in range(model.get_piece_size()):
        text = model.id_to_piece(i)
        if model.is_control(i):
            surface.append(b"")
        elif model.is_unknown(i):
            surface.append(" \u2047 ".encode())
        elif model.is_byte(i):
            surface.append(bytes([int(text[1:-1], 16)]))
        else:
            surface.append(text.replace(SPACE, " ").encode())
            numbers[text] = i
    if not {c for text in numbers for c in text} <= numbers.keys():
        raise ValueError("the vocabulary lacks a character that one of its pieces has")
    turns = {text: -model.get_score(i) for text, i in numbers.items()}
    halves = {text: _halves(text, turns) for text in numbers}
    pieces = {text: Piece(numbers[text], turns[text], parts) for text, parts in halves.items() if parts}
    return Vocabulary(pieces, surface, model.bos_id(), model.eos_id(), model.piece_to_id("<0x00>"))


def _halves(text: str, turns: dict[str, float]) -> tuple[str, str] | None:
    """The two parts that merging joins last to give ``text``; None if it never does."""
    parts = list(text) if len(text) > 1 else ["", ""]
    while len(parts) > 2:
        at = min(range(len(parts) - 1), key=lambda i: turns.get(parts[i] + parts[i + 1], inf))
        if parts[at] + parts[at + 1] not in turns:
            return None
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class PieceTokens:
    """Encodes texts as the vocabulary's own library does, and decodes ids."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.pieces = vocabulary, vocabulary.pieces
        self.text = {piece.number: text for text, piece in self.pieces.items()}
        self.starts = {number: self._edge(number, 0) for number in self.text}
        self.ends = {number: self._edge(number, 1) for number in self.text}
        self.automaton = ahocorasick.Automaton()
        self.single = np.full(0x110000, NONE)  # by code point
        for text, piece in self.pieces.items():
            if len(text) > 1:
                self.automaton.add_word(text, piece.number)
            else:
                self.single[ord(text)] = piece.number
        self.automaton.make_automaton()
        # Where no piece holds a space mark behind another character, words can be encoded apart.
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", text) for text in self.pieces)
        self.word = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s).+")
        self.length = np.zeros(len(vocabulary.surface), np.int64)
        self.length[list(self.text)] = [len(text) for text in self.text.values()]
        self.silent = np.array([not text for text in vocabulary.surface])
        self.size = self.length.tolist()
        self.pairs, self.fits = np.full(1 << PAIR_BITS, NONE), np.zeros(1 << PAIR_BITS, bool)
        # ids by word, and those that the latest words took the place of
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def _edge(self, number: int, side: int) -> list[tuple[str, float]]:
        """What stood at one edge of a piece while it was merged, latest first, each with the
        turn that ended it."""
        text, until, found = self.text[number], inf, []
        while text:
            found.append((text, until))
            _, until, halves = self.pieces[text]
            text = halves[side]
        return found

    def _neighbours(self, left: int, right: int) -> bool:
        """Whether merging leaves the two pieces side by side: nothing that stood at their border
        would have been merged across it first. Of equal merges the leftmost goes first."""
        ends = self.starts[right]
        for a, a_until in self.ends[left]:
            for b, b_until in ends:
                across = self.pieces.get(a + b)
                if across and across.turn < a_until and across.turn <= b_until:
                    return False
        return True

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """:meth:`_neighbours` for many pairs; each slot remembers the pair that was asked for last."""
        pair = left << 32 | right
        slot = (pair.astype(np.uint64) * _SPREAD >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        fit = self.fits[slot]
        new = np.flatnonzero(self.pairs[slot] != pair)
        if len(new):
            asked, which = np.unique(pair[new], return_inverse=True)
            fit[new] = np.array([self._neighbours(x >> 32, x & 0xFFFFFFFF) for x in asked.tolist()])[which]
            self.pairs[slot[new]], self.fits[slot[new]] = pair[new], fit[new]
        return fit

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of many words, worked out place by place for all of them at once."""
        joined, size = "".join(words), np.fromiter(map(len, words), np.int64, len(words))
        begin = np.cumsum(size) - size
        owner = np.repeat(np.arange(len(words)), size)
        found = np.fromiter(chain.from_iterable(self.automaton.iter(joined)), np.int64).reshape(-1, 2)
        piece, word = found[:, 1], owner[found[:, 0]]
        stop = found[:, 0] + 1 - begin[word]
        start = stop - self.length[piece]
        inside = start >= 0  # the others begin in the word before
        piece, stop, start, cells = piece[inside], stop[inside], start[inside], (begin + np.arange(len(words)))[word[inside]]
        last = np.full(len(owner) + len(words), NONE)
        last[np.arange(len(owner)) + owner + 1] = self.single[_code_points(joined)]  # where no longer piece fits
        order = np.argsort(stop.astype(np.uint8), kind="stable")
        for here in np.split(order, np.cumsum(np.bincount(stop))[:-1]):
            before, own = last[cells[here] + start[here]], piece[here]
            fits = before == NONE
            fits[~fits] = self._fit(before[~fits], own[~fits])
            last[(cells[here] + stop[here])[fits]] = own[fits]
        last, first = last.tolist(), 0
        for text in words:
            self.known[text] = self._backwards(text, last[first : first + len(text) + 1])
            first += len(text) + 1

    def _ids(self, word: str) -> bytes:
        """The ids of one word of any length."""
        last = [NONE, *self.single[_code_points(word)].tolist()]
        for stop, piece in self.automaton.iter(word):
            before = last[stop + 1 - self.size[piece]]
            if before == NONE or self._neighbours(before, piece):
                last[stop + 1] = piece
        return self._backwards(word, last)

    def _backwards(self, word: str, last: list[int]) -> bytes:
        """The ids of a word from the last piece of each of its prefixes; a character that no
        piece has gives its bytes."""
        ids, at = [], len(word)
        while at:
            piece = last[at]
            if piece == NONE:
                ids.extend(self.vocabulary.first_byte + b for b in reversed(word[at - 1].encode()))
                at -= 1
            else:
                ids.append(piece)
                at -= self.size[piece]
        return array("I", ids[::-1]).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts, begin and end included, as little-endian unsigned 32-bit numbers."""
        words = [self.word.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.before, self.known = self.known, {}
        new = list(set(chain.from_iterable(words)).difference(self.known))
        if self.before:
            again = [word for word in new if word in self.before]
            self.known.update(zip(again, map(self.before.__getitem__, again)))
            new = [word for word in new if word not in self.before]
        short = [word for word in new if len(word) <= SHORT]
        for i in range(0, len(short), 10_000):
            self._learn(short[i : i + 10_000])
        long = {word: self._ids(word) for word in new if len(word) > SHORT}
        ids = self.known if not long else ChainMap(self.known, long)
        begin, end = (array("I", [x]).tobytes() for x in (self.vocabulary.begin, self.vocabulary.end))
        return [b"".join([begin, *map(ids.__getitem__, text), end]) for text in words]

    def decode(self, ids: bytes) -> str:
        """The text of ids, without the space that encoding puts before it. A byte that belongs
        to no character gives a replacement character."""
        surface, numbers = self.vocabulary.surface, np.frombuffer(ids, "<u4")
        # characters don't reach across ids that stand for no text
        runs = [run.tolist() for run in np.split(numbers, np.flatnonzero(self.silent[numbers]))]
        texts = [b"".join(map(surface.__getitem__, run)).decode("utf-8", "each_byte") for run in runs]
        first = next((number for run in runs for number in run if surface[number]), None)
        return "".join(texts)[first in self.text and surface[first][:1] == b" " :]


codecs.register_error("each_byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


@lru_cache(1)
def _tokens(vocabulary: Vocabulary) -> PieceTokens:
    """A worker's tables, which outlive the task."""
    return PieceTokens(vocabulary)


def token_ids(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` of each row of ``docs`` (``doc_id``, ``text``): the token ids with
    begin and end, as little-endian unsigned 32-bit numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(shared.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                ids = pa.array(tokens.encode([text or "" for text in part["text"].to_pylist()]), pa.binary())
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def with_texts(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``text`` that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(shared.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                texts = pa.array([tokens.decode(ids or b"") for ids in part["ids"].to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document the number of its token ids, and digests of the ids and of the text
    that they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    both = with_texts(token_ids(documents(spark, base_dir), vocabulary), vocabulary)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
