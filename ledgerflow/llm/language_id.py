"""Language identification with segmentation-marginalised unigram models.

Each language has a probability for every piece of a fixed public vocabulary. The
probability of a word is the sum over all ways to cut it into pieces, worked out by
the forward algorithm; that of a text is the product over its words. The piece
probabilities are learned by expectation maximisation, whose expected counts come from the
same forward values and their mirror image.

Defined results for odd rows: a text that is null or has no letter gets the language
``und`` with score 0. Case, digits and punctuation play no part.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import words
from ledgerflow.llm.tables import documents, held_out, stored

VOCABULARY = "piece_bpe_32k.model"
UNKNOWN = "und"
#: Training takes about this many documents of each language, chosen by a hash of the id.
DOCUMENTS_PER_LANGUAGE = 2000
ROUNDS = 3
#: Added to every expected count, and the probability of a letter outside the vocabulary.
SMOOTHING, STRAY_LETTER = 0.01, 1e-7
#: Probabilities are scaled up after so many letters, to stay above the smallest float in words of any length.
SCALE_EVERY = 8
#: Words are scored together in tables of about so many cells.
TABLE_CELLS = 100_000
WORD_START = "\u2581"
#: A worker remembers the scores of at most so many words and those of one batch, some 20 MB.
KNOWN_WORDS = 120_000

_RUNS = re.compile(r"[^\W\d_]+")


def read_pieces(model_file: str) -> list[str]:
    """The vocabulary's pieces that can occur in lower-cased words."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i) for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p == p.lower() and (body := p.removeprefix(WORD_START)) and body.isalpha() or p == WORD_START)


class Pieces:
    """The vocabulary by the hashes of its pieces, to look up all substrings of many
    words at once."""

    def __init__(self, pieces: list[str]) -> None:
        self.longest = max(map(len, pieces))
        letters, ends = _letters(pieces)
        hashes = words.range_hashes(words.prefix_hashes(letters), ends - [len(p) for p in pieces], ends)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.seen = np.zeros(1 << 20, bool)  # most substrings are no piece, which this tells fast
        self.seen[hashes >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and the numbers of those pieces."""
        maybe = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        right = self.hashes[at] == hashes[maybe]
        return maybe[right], self.order[at[right]]


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All letters as numbers, and where each text ends."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), np.cumsum([len(x) for x in texts])


def alike(texts: list[str]) -> Iterator[np.ndarray]:
    """The numbers of the texts in blocks of similar length, the longest first."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    order = np.argsort(-sizes, kind="stable")
    first = 0
    while first < len(order):
        last = first + max(1, TABLE_CELLS // (int(sizes[order[first]]) + 20))
        yield order[first:last]
        first = last


class Lattice:
    """All places of vocabulary pieces in a list of words."""

    def __init__(self, pieces: Pieces, texts: list[str]) -> None:
        self.longest = pieces.longest
        letters, ends = _letters([WORD_START + x for x in texts])
        prefix = words.prefix_hashes(letters)
        self.lengths = np.diff(ends, prepend=0)
        word = np.repeat(np.arange(len(texts)), self.lengths)
        left = ends[word] - np.arange(len(letters))  # letters from here to the end of the word
        found = []
        for size in range(1, pieces.longest + 1):
            starts = np.flatnonzero(left >= size)
            if not len(starts):
                break
            hit, piece = pieces.find(words.range_hashes(prefix, starts, starts + size))
            found.append((starts[hit], np.full(len(hit), size), piece))
            if size == 1:  # other single letters have the row after the last piece
                stray = np.setdiff1d(starts, starts[hit], assume_unique=True)
                found.append((stray, np.ones(len(stray), int), np.full(len(stray), len(pieces.hashes))))
        start, size, self.piece = map(np.concatenate, zip(*found))
        self.word = word[start]
        self.start = start - (ends - self.lengths)[self.word]
        self.end = self.start + size

    def _sum(self, p: np.ndarray, backward: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """``out[l, i, w]``: the summed probability, in language ``l``, of all
        segmentations of the first ``i`` letters of word ``w``, or backward of the
        letters from ``i`` on; and the logarithm of what it still has to be multiplied by."""
        width, n = int(self.lengths.max()) + 1, len(self.lengths)
        source, target = (self.end, self.start) if backward else (self.start, self.end)
        out, scale = np.zeros((2, p.shape[1], width, n))
        out[:, self.lengths if backward else 0, np.arange(n)] = 1
        order = np.argsort(target.astype(np.min_scalar_type(width)), kind="stable")
        cuts = np.searchsorted(target[order], np.arange(width + 1))
        word, piece = self.word[order], self.piece[order]
        cell = source[order] * n + word
        for values, scales, chances in zip(out, scale, np.ascontiguousarray(p.T)):
            chance, level = chances[piece], np.zeros(n)
            for t in range(width - 2, -1, -1) if backward else range(1, width):
                m = slice(cuts[t], cuts[t + 1])
                values[t] += np.bincount(word[m], values.ravel()[cell[m]] * chance[m], n)
                scales[t] = level
                if t % SCALE_EVERY == 0:  # later sums read no further back than the longest piece
                    recent = slice(t, t + self.longest) if backward else slice(max(t - self.longest + 1, 0), t + 1)
                    most = values[recent].max(axis=0)
                    most[most == 0] = 1
                    values[recent] /= most
                    level = level + np.log(most)
                    scales[recent] = level
        return out, scale

    def log_probabilities(self, p: np.ndarray) -> np.ndarray:
        """For each word and language, the logarithm of the summed probability of all segmentations."""
        out, scale = (x[:, self.lengths, np.arange(len(self.lengths))].T for x in self._sum(p))
        return np.log(out) + scale

    def expected_counts(self, p: np.ndarray, language: int, counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words that occur ``counts`` times."""
        p = p[:, language : language + 1]
        (ahead, ahead_scale), (behind, behind_scale) = self._sum(p), self._sum(p, backward=True)
        last = self.lengths, np.arange(len(self.lengths))
        total = np.log(ahead[0][last]) + ahead_scale[0][last]
        before, after = (self.start, self.word), (self.end, self.word)
        share = np.log(ahead[0][before]) + np.log(behind[0][after]) + np.log(p[self.piece, 0])
        share = np.exp(share + ahead_scale[0][before] + behind_scale[0][after] - total[self.word])
        return np.bincount(self.piece, share * counts[self.word], len(p))


def letter_runs(token: str) -> list[str]:
    """The runs of letters in a token."""
    runs = _RUNS.findall(token) if not token.isalpha() else [token]
    runs = ["".join(c for c in run if c.isalpha()) if not run.isalpha() else run for run in runs]
    return [run for run in runs if run]


@dataclass(frozen=True)
class LanguageModel:
    """``probabilities[piece, language]``; the last row is for letters outside the vocabulary."""

    languages: list[str]
    pieces: list[str]
    probabilities: np.ndarray
    key: str  # tells a worker's remembered scores apart from those of another model


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


class Scorer:
    """Log-probabilities of texts, remembered word by word."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.pieces = Pieces(model.pieces)
        self.forget()

    def forget(self) -> None:
        self.known, self.learned = _Numbers(), 0
        # a column for each known word: log-probabilities, and its number of letters
        self.scores = np.zeros((len(self.model.languages) + 1, 1024))

    def learn(self) -> None:
        """Score the words that were numbered since the last call."""
        tokens = list(islice(self.known, self.learned, None))
        if len(self.known) > self.scores.shape[1]:
            self.scores = np.concatenate([self.scores, np.zeros((len(self.scores), len(self.known)))], axis=1)
        runs = [letter_runs(token) for token in tokens]
        flat = list(chain.from_iterable(runs))
        if flat:
            owner = np.repeat(np.arange(len(runs)), [len(x) for x in runs])
            values = np.array([[len(x) for x in flat]] * len(self.scores), float)
            for part in alike(flat):
                values[:-1, part] = Lattice(self.pieces, [flat[i] for i in part]).log_probabilities(self.model.probabilities).T
            for row, column in zip(self.scores, values):
                row[self.learned : len(self.known)] = np.bincount(owner, column, len(runs))
        self.learned = len(self.known)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text, and its posterior probability under equal priors."""
        tokens = [(text or "").lower().split() for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        number = np.fromiter(map(self.known.__getitem__, chain.from_iterable(tokens)), np.int64)
        self.learn()
        ends = np.cumsum([0, *map(len, tokens)])
        filled = np.flatnonzero(np.diff(ends))
        sums = np.zeros((len(self.scores), len(tokens)))
        if len(filled):
            for row, values in zip(sums, self.scores):
                row[filled] = np.add.reduceat(values[number], ends[filled])
        logs, letters = sums[:-1].T, sums[-1]
        best = logs.argmax(axis=1)
        posterior = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        return [self.model.languages[b] if n else UNKNOWN for b, n in zip(best, letters)], np.where(letters > 0, posterior, 0.0)


_scorers: dict[str, Scorer] = {}


def scorer(model: LanguageModel) -> Scorer:
    """The worker's scorer for a model; it outlives the task."""
    if model.key not in _scorers:
        _scorers.clear()
        _scorers[model.key] = Scorer(model)
    return _scorers[model.key]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = [(lang, run) for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()) for token in text.lower().split() for run in letter_runs(token)]
        counts = pa.table({"lang": [x for x, _ in runs], "word": [x for _, x in runs]}, pa.schema([("lang", pa.string()), ("word", pa.string())])).group_by(["lang", "word"]).aggregate([([], "count_all")])
        yield from counts.rename_columns(["lang", "word", "n"]).to_batches()


def train(labelled: DataFrame, vocabulary_file: str, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel | None:
    """Learn piece probabilities from ``doc_id``, ``text`` and ``lang``. Rows without
    text or language are left out; without any other row there is no model.

    The word counts are spread over the cluster; what reaches the driver in each
    round is one number for each piece and language."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = dict(labelled.groupBy("lang").count().collect())
    languages = sorted(sizes)
    if not languages:
        return None
    share = F.element_at(F.create_map(*chain.from_iterable((F.lit(k), F.lit(min(1.0, per_language / n))) for k, n in sizes.items())), F.col("lang"))
    chosen = labelled.where(F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)), F.lit(0)) < share * 1_000_000)
    counted = stored(chosen.select("lang", "text").mapInArrow(_word_counts, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")))

    pieces = read_pieces(vocabulary_file)
    p = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    p[-1] = STRAY_LETTER

    def expect(p: np.ndarray) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, known = np.zeros_like(p), Pieces(pieces)
            for batch in batches:
                lang, n = np.array(batch["lang"].to_pylist()), batch["n"].to_numpy()
                for k, name in enumerate(languages):
                    at = np.flatnonzero(lang == name)
                    found = batch["word"].take(pa.array(at)).to_pylist()
                    for part in alike(found):
                        total[:, k] += Lattice(known, [found[i] for i in part]).expected_counts(p, k, n[at[part]])
            piece, k = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(k), pa.array(total[piece, k])], ["piece", "language", "n"])

        return run

    for _ in range(ROUNDS):
        counts = np.full(p.shape, SMOOTHING)
        for piece, k, n in counted.mapInArrow(expect(p), "piece long, language long, n double").groupBy("piece", "language").agg(F.sum("n")).collect():
            counts[piece, k] += n
        p = counts / counts[:-1].sum(axis=0)
        p[-1] = STRAY_LETTER
    return LanguageModel(languages, pieces, p, uuid.uuid4().hex)


def languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for each row. Without a model every
    language is unknown."""
    if model is None:
        return docs.select(F.col("doc_id").cast("long"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                found, score = scorer(shared.value).predict(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def with_clear_language(docs: DataFrame, model: LanguageModel | None, min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text has a language with a
    score of at least ``min_score``. Without a model, as for documents without any given
    language, every row whose text has a letter stays."""
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                found, score = scorer(shared.value).predict(part["text"].to_pylist())
                yield part.filter(pa.array((np.array(found) != UNKNOWN) & (score >= min_score)))

    return docs.mapInArrow(run, docs.schema)


def model_of(spark: SparkSession, docs: DataFrame) -> LanguageModel | None:
    """A model learned from all documents that aren't held out."""
    return train(docs.where(~held_out()), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, by a model learned from the languages given for
    four fifths of them."""
    docs = documents(spark, base_dir)
    found = languages(docs, model_of(spark, docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
