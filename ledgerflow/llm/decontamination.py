"""Find documents that contain benchmark items.

The items form a BM25 inverted index.  Every passage of every document is a query
against it: block-max WAND skips the items whose upper bounds cannot reach the
threshold, and returns all that do.  What it returns is then confirmed on
the word shingles of the item's question and of its answer. As one changed word takes several
shingles, enough of a part's words in their places will do instead.
Punctuation at the edges of words doesn't count, in items and documents alike.

Weights are divided by the item's score for its own text, so one threshold fits
short and long items: 1 means that a passage has all of an item's words.

Defined results for odd rows: null and empty texts contain nothing; items
without words, or without an id, are found nowhere; rows without ``doc_id`` take no part;
equal items are each reported.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import words
from ledgerflow.llm.tables import documents
from ledgerflow.sources.tables import read_table

SHINGLE = 5
#: Share of an item's shingles that a passage must have, for question and answer each.
OVERLAP = 0.8
#: Share of an item's own score that a passage must reach to be looked at closely.
#: An item with 80 % of its shingles in a passage has well over half of its words there.
THRESHOLD = 0.5
K1, B = 1.2, 0.75
BLOCK = 32
#: An index holds the items of about so many bytes of text at most; more items take more passes.
#: In a worker it takes some 13 times as much.
INDEX_BYTES = 4_000_000


def question_and_answer(text: str) -> tuple[str, str]:
    """The answer is what follows the last line feed or, in a single line, the last
    full stop or question mark before the end; an item without either is both."""
    body = text.strip()
    cut = max(body.rfind("\n"), 0) or max(body.rfind(". ", 0, -1), body.rfind("? ", 0, -1)) + 1
    return (body[:cut], body[cut:]) if cut > 0 else (body, body)


_IS_PUNCTUATION = np.zeros(256, bool)
_IS_PUNCTUATION[list(string.punctuation.encode())] = True


def bare_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`words.word_hashes`, without the punctuation before and after each word."""
    mark = _IS_PUNCTUATION[data]
    general = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))  # curly quotes, dashes and the like
    for k in range(3):
        mark[general + k] = True
    at = np.flatnonzero(mark)
    if not len(at):
        return words.word_hashes(data, offsets)
    begins = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    length = np.diff(begins, append=len(at))
    before, after = np.repeat(at[begins] - 1, length), np.repeat(at[begins + length - 1] + 1, length)
    doc = np.searchsorted(offsets, at, "right")
    inner = (before >= offsets[doc - 1]) & (after < offsets[doc])
    inner[inner] = ~words.IS_SPACE[data[before[inner]]] & ~words.IS_SPACE[data[after[inner]]]
    data = data.copy()
    data[at[~inner]] = 0x20
    return words.word_hashes(data, offsets)


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return bare_words(data, np.array([0, len(data)]))[0]


def _in_place(part: np.ndarray, passage: np.ndarray) -> float:
    """The largest share of the words of ``part`` that a run of the passage has in the same places."""
    return float((np.lib.stride_tricks.sliding_window_view(passage, len(part)) == part).mean(axis=1).max()) if len(passage) >= len(part) else 0.0


class ItemIndex:
    """Postings of the items' words, sorted by item, with the largest weight of
    each word and of each block of ``BLOCK`` postings."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        texts = [(i, text, _hashes(text)) for i, text in items]
        texts = [x for x in texts if len(x[2])]
        self.ids = [i for i, _, _ in texts]
        self.parts = []
        for _, text, _ in texts:
            parts = [_hashes(part) for part in question_and_answer(text)]
            self.parts.append([(size, np.unique(words.shingle_hashes(part, size)), part) for part in parts if (size := min(SHINGLE, len(part)))])
        self.longest = max((len(h) for _, _, h in texts), default=0)
        average = sum(len(h) for _, _, h in texts) / max(1, len(texts))
        found = defaultdict(list)
        for n, (_, _, h) in enumerate(texts):
            for word, tf in zip(*np.unique(h, return_counts=True)):
                found[word].append((n, tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(h) / average))))
        rare = {w: math.log(1 + (len(texts) - len(p) + 0.5) / (len(p) + 0.5)) for w, p in found.items()}
        own = np.zeros(len(texts))
        for w, postings in found.items():
            for n, weight in postings:
                own[n] += rare[w] * weight
        self.terms = np.array(sorted(found), np.uint64)
        self.postings = [([n for n, _ in found[w]], [rare[w] * x / own[n] for n, x in found[w]]) for w in self.terms]
        self.most = np.array([max(x) for _, x in self.postings])
        self.blocks = [[max(x[i : i + BLOCK]) for i in range(0, len(x), BLOCK)] for _, x in self.postings]
        self._split_lists(len(texts))

    def _split_lists(self, n_items: int) -> None:
        """Choose the shorter lists so that the words of all others give no item more
        than half the threshold (``rest``). What a passage has in the short lists
        then bounds each item's score closely."""
        lengths = np.array([len(items) for items, _ in self.postings], np.int64)
        self.rest = np.zeros(n_items)
        short = np.ones(len(lengths), bool)
        for length in np.unique(lengths)[::-1]:
            rest = self.rest.copy()
            for t in np.flatnonzero(lengths == length):
                rest[self.postings[t][0]] += self.postings[t][1]
            if rest.max() > THRESHOLD / 2:
                break
            self.rest, short = rest, short & (lengths != length)
        self.width = np.where(short, lengths, 0)
        self.start = np.cumsum(self.width) - self.width
        lists = [self.postings[t] for t in np.flatnonzero(short)]
        self.item = np.array([n for items, _ in lists for n in items], np.int64)
        self.weight = np.array([x for _, weights in lists for x in weights])

    def _promising(self, passage: np.ndarray, term: np.ndarray) -> np.ndarray:
        """The passages in which some item may reach the threshold; ``passage`` and
        ``term`` list each passage's distinct words."""
        width = self.width[term]
        at = np.repeat(self.start[term] - np.cumsum(width) + width, width) + np.arange(width.sum())
        pair = np.repeat(passage, width) * len(self.ids) + self.item[at]
        items = len(self.ids)
        if (cells := (int(passage.max(initial=0)) + 1) * items) <= 4 * len(pair) + 1_000_000:
            score = np.bincount(pair, self.weight[at], cells).reshape(-1, items) + self.rest
            return np.flatnonzero((score >= THRESHOLD - 1e-9).any(axis=1))
        pairs, number = np.unique(pair, return_inverse=True)
        score = np.bincount(number, self.weight[at], len(pairs)) + self.rest[pairs % items]
        return np.unique(pairs[score >= THRESHOLD - 1e-9] // items)

    def search(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """Block-max WAND: every item whose weights for ``terms`` sum to ``threshold`` or more."""
        lists = [[self.postings[t][0][0], 0, t] for t in terms]  # current item, position, term
        found = []
        while lists:
            lists.sort()
            bound, pivot = 0.0, None
            for k, (item, _, t) in enumerate(lists):
                bound += self.most[t]
                if bound >= threshold:
                    pivot = item
                    break
            if pivot is None:
                break
            while k + 1 < len(lists) and lists[k + 1][0] == pivot:
                k += 1
            upto = lists[: k + 1]
            block_bound, ends = 0.0, []
            for entry in upto:
                items = self.postings[entry[2]][0]
                at = entry[1]
                while at < len(items) and items[min(len(items), (at // BLOCK + 1) * BLOCK) - 1] < pivot:
                    at = (at // BLOCK + 1) * BLOCK  # a block that ends before the pivot
                if at < len(items):
                    block_bound += self.blocks[entry[2]][at // BLOCK]
                    ends.append(items[min(len(items), (at // BLOCK + 1) * BLOCK) - 1])
            if block_bound < threshold:
                # no item up to the end of the nearest block can reach it
                following = min([*ends, *(e[0] - 1 for e in lists[k + 1 : k + 2])], default=pivot) + 1
                self._move(upto, max(following, pivot + 1))
            elif lists[0][0] == pivot:
                score = sum(self.postings[t][1][at] for _, at, t in upto)
                if score >= threshold:
                    found.append((pivot, score))
                self._move(upto, pivot + 1)
            else:
                self._move([e for e in upto if e[0] < pivot], pivot)
            lists = [e for e in lists if e[0] is not None]
        return found

    def _move(self, entries: list[list], item: int) -> None:
        """Move lists on to their first posting at or after ``item``."""
        for entry in entries:
            items = self.postings[entry[2]][0]
            at = entry[1]
            while at < len(items) and items[at] < item:
                last = min(len(items), (at // BLOCK + 1) * BLOCK)
                at = last if items[last - 1] < item else at + 1
            entry[0], entry[1] = (items[at] if at < len(items) else None), at

    def overlaps(self, n: int, passage: np.ndarray) -> list[float]:
        """How much of item ``n`` a passage has: question, answer. That is the share of the
        shingles or, if that is more, of the words in their places."""
        out = []
        for size, shingles, part in self.parts[n]:
            share = float(np.isin(shingles, words.shingle_hashes(passage, size)).mean()) if len(passage) >= size else 0.0
            out.append(max(share, _in_place(part, passage)) if share < OVERLAP else share)
        return out

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, float, list[float]]]:
        """Search for every passage of a block of documents; yields document,
        item, score and overlaps. A passage is two steps of words, and a step is as
        long as the longest item, so each item lies whole in some passage."""
        hashes, begins = bare_words(data, offsets)
        if not len(hashes) or not self.ids:
            return
        step = self.longest
        term = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = np.flatnonzero((self.terms[term] == hashes) & (self.width[term] > 0))
        if not len(known):
            return
        term = term[known]
        counts = np.diff(begins)
        doc = np.repeat(np.arange(len(counts)), counts)[known]
        place = known - begins[doc]
        first_step = 1 + np.concatenate([[0], np.cumsum(counts // step + 2)])  # with an empty step between documents
        at = first_step[doc] + place // step
        # a word counts once in a passage: only where it did not occur before in it
        word = doc * len(self.terms) + term
        order = np.argsort(word, kind="stable")
        again = np.diff(word[order]) == 0
        before = np.full(len(known), -1)
        before[order[1:][again]] = place[order[:-1][again]]
        start = place // step * step
        here, following = before < start, before < start - step
        for passage in self._promising(np.concatenate([at[here], at[following] - 1]), np.concatenate([term[here], term[following]])):
            d = int(np.searchsorted(first_step, passage, "right")) - 1
            a = begins[d] + (passage - first_step[d]) * step
            b = min(a + 2 * step, begins[d + 1])
            for n, score in self.search(np.flatnonzero(np.isin(self.terms, hashes[a:b])), THRESHOLD):
                overlaps = self.overlaps(n, hashes[a:b])
                if min(overlaps) >= OVERLAP:
                    yield d, n, score, overlaps


def _indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes that together hold all items, each of a bounded size."""
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = 1 + 2 * size // INDEX_BYTES if size > INDEX_BYTES else 1
    for k in range(slices):
        yield ItemIndex(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k).collect())


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and item it contains: ``doc_id``, ``item_id``, the
    share ``score`` of the item's own BM25 score, ``question_overlap`` and
    ``answer_overlap``, each the best of the document's passages."""
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
    out = None
    for index in _indexes(benchmark):
        shared = spark.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                best = {}
                for first, data, offsets in words.blocks(batch["text"]):
                    for d, n, score, overlaps in index.matches(data, offsets):
                        found = (score, overlaps[0], overlaps[-1])
                        best[first + d, n] = max(found, best.get((first + d, n), found))
                ids = batch["doc_id"].to_pylist()
                rows = [(ids[d], index.ids[n], *found) for (d, n), found in best.items()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i < 2 else pa.float64()) for i, c in enumerate(zip(*rows) if rows else [[]] * 5)], names)

        found = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
        out = found if out is None else out.union(found)
    return out


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of
    its question and answer the document has."""
    return benchmark_matches(documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))
