"""Pack tokenised documents into training sequences.

Sequences are bins with three capacities: tokens, number of documents, and
attention cost (the sum of squared piece lengths).  Pieces go, longest first, to the
open bin that fits best under all three: the one with the largest weighted dot
product of its remaining capacities and the piece's needs, or with the smallest norm of
what would remain.

Pieces of one length are alike, so the packing is worked out on the histogram of
lengths, which has at most as many entries as a sequence has tokens, whatever the
number of documents.  It yields runs of bins that are filled alike; Spark then numbers the pieces of each length
and looks up the run each number falls into.

Defined results for odd rows: a null or empty text is a document of just the end
token; rows that repeat a ``doc_id`` are packed each; rows without ``doc_id`` are
packed too.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import documents, stored

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How that vocabulary splits text before merging bytes, and the one token of its own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
END_TOKEN = 2
#: The pieces of one length are numbered within so many slices, so that a length
#: that many documents have is no single task's work.
SLICES = 256
#: A worker remembers the tokens of at most so many words after a space and as many at the start
#: of a text, some 30 MB each.
KNOWN_WORDS = 200_000


@dataclass(frozen=True)
class Capacity:
    """What a sequence can hold. Without limits of their own, ``documents`` and
    ``attention`` are as large as ``tokens`` allows at most."""

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], float)


#: A space before a visible character always begins a new token, so a text can be
#: cut there and encoded word by word.
_CUT = re.compile(r" (?=\S)")


class _Known(dict):
    """Token ids of words that follow ``before``, as little-endian unsigned 32-bit
    numbers; unknown words are encoded when they are asked for."""

    def __init__(self, encode: Callable[[str], list[int]], before: str) -> None:
        super().__init__()
        self.encode, self.before = encode, before

    def __missing__(self, word: str) -> bytes:
        if self.before and (not word or word[0].isspace()):
            raise LookupError("a space before white space does not begin a token")
        found = self[word] = array("I", self.encode(self.before + word)).tobytes()
        return found


class WordTokens:
    """Token ids by a byte-level BPE tokenizer, remembered word by word."""

    def __init__(self, definition: str) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, definition.splitlines())}
        encode = partial(tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL).encode, allowed_special="all")
        self.first, self.inner = _Known(encode, ""), _Known(encode, " ")

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit numbers."""
        for known in (self.first, self.inner):
            if len(known) > KNOWN_WORDS:
                known.clear()
        first, *rest = text.split(" ")
        try:
            return self.first[first] + b"".join(map(self.inner.__getitem__, rest))
        except LookupError:
            first, *rest = _CUT.split(text)
            return self.first[first] + b"".join(map(self.inner.__getitem__, rest))


@lru_cache(1)
def _tokens(definition: str) -> WordTokens:
    return WordTokens(definition)


def pieces(docs: DataFrame, tokenizer_file: str, length: int) -> DataFrame:
    """The documents' token ids, each document ended by ``END_TOKEN``, in pieces of at
    most ``length``; where a document is cut, its first piece takes what is over."""
    with open(tokenizer_file) as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([END_TOKEN], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(definition.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                out = defaultdict(list)
                for doc_id, ids in zip(part["doc_id"].to_pylist(), (tokens.encode(x or "") for x in part["text"].to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    start, stop = 0, (n - 1) % length + 1
                    for k in range(-(-n // length)):
                        for name, value in (("doc_id", doc_id), ("piece", k), ("start", start), ("length", stop - start), ("ids_crc32", crc32(ids[4 * start : 4 * stop]))):
                            out[name].append(value)
                        start, stop = stop, stop + length
                yield pa.RecordBatch.from_arrays([pa.array(out[c], pa.int32() if c == "piece" else pa.int64()) for c in _PIECE], _PIECE)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


_PIECE = ["doc_id", "piece", "start", "length", "ids_crc32"]


def best_fit(histogram: dict[int, int], capacity: Capacity, by: str = "norm", weights: tuple = (1.0, 1.0, 1.0)) -> list[tuple]:
    """Pack ``histogram[length]`` pieces of each length. Returns runs of bins as
    ``(length, first piece, pieces a bin, first bin, bins, offset)``: of the pieces of a
    length, numbered from 0, those from the first on go to the bins in turn,
    beginning at the offset.

    A piece that exceeds a capacity on its own is refused with a ``ValueError``.
    """
    full = capacity.vector()
    weight = np.array(weights) / full**2
    runs, first_free = [], 0
    open_bins: dict[tuple, list] = defaultdict(list)  # remaining capacities: ranges of bins alike
    for length in sorted(histogram, reverse=True):
        need = np.array([length, 1, length**2], float)
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
        done, left = 0, histogram[length]
        while left:
            rest = np.array(list(open_bins), float).reshape(-1, 3)
            fits = np.flatnonzero((rest >= need).all(axis=1))
            if len(fits):
                score = (weight * rest[fits] * need).sum(axis=1) if by == "dot" else -(weight * (rest[fits] - need) ** 2).sum(axis=1)
                key = tuple(rest[fits[np.argmax(score)]])
                first, bins = open_bins[key].pop()
                if not open_bins[key]:
                    del open_bins[key]
            else:
                key, first, bins = tuple(full), first_free, None
            # after a piece, the same bin fits the next one better still
            each = int(min(np.array(key) // need)) if by == "norm" else 1
            each = min(each, left)
            used = left // each if bins is None else min(bins, left // each)
            if bins is None:
                first_free += used
            elif used < bins:
                open_bins[key].append((first + used, bins - used))
            runs.append((length, done, each, first, used, int(full[0] - key[0])))
            open_bins[tuple(np.array(key) - each * need)].append((first, used))
            done, left = done + each * used, left - each * used
    return runs


def pack(docs: DataFrame, tokenizer_file: str, capacity: Capacity = Capacity()) -> DataFrame:
    """The pieces of all documents with the ``sequence_id`` each belongs to and its
    ``offset`` there; a sequence's pieces follow each other without gaps."""
    cut = stored(pieces(docs, tokenizer_file, capacity.tokens).withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SLICES))))
    sizes = cut.groupBy("length", "slice").count()
    by_slice = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "slice", F.coalesce(F.sum("count").over(by_slice), F.lit(0)).alias("before"))
    runs = defaultdict(list)
    for length, *run in best_fit(dict(sizes.groupBy("length").agg(F.sum("count")).collect()), capacity):
        runs[length].append(run)
    table = docs.sparkSession.sparkContext.broadcast({k: np.array(v, np.int64).T for k, v in runs.items()})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            for size in np.unique(length):
                here = np.flatnonzero(length == size)
                first, each, first_bin, _, base = table.value[size]
                run = np.searchsorted(first, number[here], "right") - 1
                sequence[here] = first_bin[run] + (number[here] - first[run]) // each[run]
                offset[here] = base[run] + (number[here] - first[run]) % each[run] * size
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in _PIECE), pa.array(sequence), pa.array(offset)], [*_PIECE, "sequence_id", "offset"])

    # equal rows are interchangeable, so the numbering comes out right in whatever order they are
    order = Window.partitionBy("length", "slice").orderBy("doc_id", "piece", "start", "ids_crc32")
    numbered = cut.withColumn("number", F.row_number().over(order) - 1).join(before, ["length", "slice"])
    return numbered.select(*_PIECE, (F.col("number") + F.col("before")).alias("number")).mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack(documents(spark, base_dir), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
