"""Remove long byte strings that occur more than once in a corpus.

Comparing all suffixes of all texts with each other would move every byte many
times over. But equal strings of ``LENGTH`` bytes choose the same anchor, the
``ANCHOR``-byte string in them with the smallest hash. So texts are cut into chunks:
runs of string starts with one anchor. Only chunks whose anchor occurs again
can repeat. Chunks that are equal as a whole are settled by their hash; of the others one
of each kind goes to a suffix sort together with those that share its anchor. A passage
that very many texts quote in different surroundings gives an anchor too many chunks for
one task; their strings are dealt out one by one, by the hash of all their bytes.

The sort is a merge sort of the suffixes at equal distance from the anchor, without those
whose ``LENGTH`` bytes have a hash of their own. Prefix
polynomial hashes find how far two suffixes agree by binary search, so a comparison
takes a logarithmic number of steps; neighbours that agree in ``LENGTH`` bytes are
then compared byte by byte, which excludes hash collisions.

Defined results for odd rows: a null text is empty; texts shorter than ``LENGTH``
bytes repeat nothing; rows that repeat a text repeat all of it, whatever their ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import words
from ledgerflow.llm.tables import documents
from ledgerflow.sources.tables import materialise

LENGTH, ANCHOR = 200, 40
#: A task sorts the chunks of whole anchors, about so many bytes at a time.
SORT_BYTES = 2_000_000
#: The strings of an anchor with more bytes of chunks than this are dealt out one by one.
ANCHOR_BYTES = 8_000_000
#: The ``anchor_at`` of such a string; its ``anchor`` is the hash of all its bytes.
_ALONE = -1

_CHUNK = "doc long, start long, windows long, anchor_at long, anchor long, content long"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` successive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def chunks_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Chunks of a block of documents: document, first string start, number of
    starts, distance of the anchor, and hashes of the anchor and of all bytes."""
    n = len(data) - LENGTH + 1
    whole = np.flatnonzero(np.diff(offsets) >= LENGTH)
    if n <= 0 or not len(whole):
        return (np.zeros(0, np.int64),) * 6
    prefix = words.prefix_hashes(data)
    places = np.arange(len(data) - ANCHOR + 1)
    hashes = words.range_hashes(prefix, places, places + ANCHOR)
    # the place in the lower half: the first of equal hashes counts, and can be read off
    ranked = (hashes >> np.uint64(32) << np.uint64(32)) | places.astype(np.uint64)
    anchor = (_least(ranked, LENGTH - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    change = np.zeros(n + 1, np.int8)
    change[offsets[:-1][whole]] = 1
    change[offsets[1:][whole] - LENGTH + 1] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8) > 0
    new = np.ones(n, bool)
    new[1:] = (np.diff(anchor) != 0) | (inside[1:] != inside[:-1])
    cuts = np.flatnonzero(new)
    sizes = np.diff(cuts, append=n)
    starts, sizes = cuts[inside[cuts]], sizes[inside[cuts]]
    doc = np.searchsorted(offsets, starts, "right") - 1
    at = anchor[starts]
    return doc, starts - offsets[doc], sizes, at - starts, hashes[at].view(np.int64), words.range_hashes(prefix, starts, starts + sizes + LENGTH - 1).view(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _CHUNK.split(", ")]
    for batch in batches:
        key = batch["doc"].to_numpy()
        for first, data, offsets in words.blocks(batch["text"]):
            doc, *rest = chunks_of(data, offsets)
            yield pa.RecordBatch.from_arrays([pa.array(key[first + doc]), *map(pa.array, rest)], names)


class Suffixes:
    """Suffixes of a byte array, compared by their first ``LENGTH`` bytes."""

    def __init__(self, data: np.ndarray) -> None:
        self.data = data
        self.prefix = words.prefix_hashes(data)
        self.scale = words.powers(words._BASE_INVERSE, len(data) + 1)
        self.whole = (self.prefix[LENGTH:] - self.prefix[:-LENGTH]) * self.scale[:-LENGTH]

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` have in common, up to ``LENGTH``."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), LENGTH)
        pa_, pb = self.prefix[a], self.prefix[b]
        sa, sb = self.scale[a], self.scale[b]
        for _ in range(LENGTH.bit_length()):
            middle = (low + high + 1) >> 1
            same = (self.prefix[a + middle] - pa_) * sa == (self.prefix[b + middle] - pb) * sb
            low, high = np.where(same, middle, low), np.where(same, high, np.maximum(middle - 1, low))
        return low

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Negative, 0 or positive, as the suffix at ``a`` comes before, with or after that at ``b``."""
        order = np.zeros(len(a), np.int64)
        apart = np.flatnonzero(self.whole[a] != self.whole[b])
        a, b = a[apart], b[apart]
        inner = np.minimum(self.agree(a, b), LENGTH - 1)
        order[apart] = self.data[a + inner].astype(np.int64) - self.data[b + inner]
        return order

    def seen_again(self, suffixes: np.ndarray) -> np.ndarray:
        """Those whose first ``LENGTH`` bytes share their hash with another one's."""
        hashes = self.whole[suffixes]
        order = np.argsort(hashes)
        same = np.flatnonzero(np.diff(hashes[order]) == 0)
        again = np.zeros(len(suffixes), bool)
        again[order[same]] = again[order[same + 1]] = True
        return np.flatnonzero(again)

    def sort(self, suffixes: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Merge sort of the suffixes within each group; all groups at once."""
        size = np.diff(begins, append=len(suffixes))
        begin, size = np.repeat(begins, size), np.repeat(size, size)
        suffixes, width = suffixes.copy(), 1
        while len(active := np.flatnonzero(size > width)):
            own, first, end = suffixes[active], begin[active], size[active]
            place = active - first
            run = place // width
            other = (run ^ 1) * width
            low, high = np.minimum(other, end), np.minimum(other + width, end)
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) >> 1
                order = self.compare(suffixes[first[open_] + middle], own[open_])
                before = (order < 0) | ((order == 0) & (run[open_] % 2 == 1))
                low[open_] = np.where(before, middle + 1, low[open_])
                high[open_] = np.where(before, high[open_], middle)
            ahead = np.where(other < end, low - other, 0)
            suffixes[first + (run & ~1) * width + place % width + ahead] = own
            width *= 2
        return suffixes

    def repeated(self, suffixes: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The suffixes whose first ``LENGTH`` bytes another one of the group has too."""
        ordered = self.sort(suffixes, begins)
        inner = np.ones(len(ordered), bool)
        inner[begins] = False
        second = np.flatnonzero(inner)
        second = second[self.whole[ordered[second - 1]] == self.whole[ordered[second]]]
        strings = np.lib.stride_tricks.sliding_window_view(self.data, LENGTH)
        out = [np.zeros(0, np.int64)]
        for i in range(0, len(second), 50_000):
            a, b = ordered[second[i : i + 50_000] - 1], ordered[second[i : i + 50_000]]
            right = (strings[a] == strings[b]).all(axis=1)
            out += [a[right], b[right]]
        return np.unique(np.concatenate(out))


def _strings(texts: list[bytes], windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of some chunks, where each chunk begins, and for each of their strings
    its chunk and its place there."""
    base = np.cumsum([0, *map(len, texts)])[:-1]
    chunk = np.repeat(np.arange(len(texts)), windows)
    return np.frombuffer(b"".join(texts), np.uint8), base, chunk, np.arange(len(chunk)) - np.repeat(np.cumsum(windows) - windows, windows)


def _settle(rows: pa.Table) -> pa.RecordBatch:
    """Find the repeated strings among chunks that share anchors."""
    rows = rows.combine_chunks()
    doc, start, windows, at, anchor = (rows[c].to_numpy() for c in ("doc", "start", "windows", "anchor_at", "anchor"))
    data, base, chunk, inner = _strings(rows["bytes"].to_pylist(), windows)
    suffixes = Suffixes(data)
    again = suffixes.seen_again(base[chunk] + inner)
    chunk, inner = chunk[again], inner[again]
    # only strings at the same distance from the same anchor can be equal
    group = np.unique(anchor, return_inverse=True)[1][chunk] * LENGTH + (at[chunk] - inner)
    order = np.argsort(group, kind="stable")
    size = np.unique(group[order], return_counts=True)[1]
    found = np.zeros(0, np.int64)
    if len(order):
        found = suffixes.repeated((base[chunk] + inner)[order], np.cumsum(size) - size)
    owner = np.searchsorted(base, found, "right") - 1
    begin = np.flatnonzero(np.diff(found, prepend=-2) != 1) if len(found) else found
    begin = np.union1d(begin, np.flatnonzero(np.diff(owner, prepend=-1))) if len(found) else begin
    last = np.append(begin[1:], len(found))[: len(begin)] - 1
    owner = owner[begin]
    shift = start[owner] - base[owner]
    return pa.RecordBatch.from_arrays([pa.array(doc[owner]), pa.array(found[begin] + shift), pa.array(found[last] + shift + LENGTH)], ["doc", "start", "stop"])


def _sorted_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle chunks that come sorted by anchor, whole anchors together."""
    held, size = [], 0
    for batch in batches:
        for i in range(0, batch.num_rows, 2000):
            part = batch.slice(i, 2000)
            held.append(part)
            size += part["bytes"].nbytes
            if size >= SORT_BYTES:
                rows = pa.Table.from_batches(held)
                anchor = rows["anchor"].to_numpy()
                cut = done = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
                if not cut and rows["anchor_at"][0].as_py() == _ALONE:  # one string; one of its copies stands for it later
                    cut, done = len(rows) - 1, len(rows)
                if cut:
                    yield _settle(rows.slice(0, done))
                    held, size = rows.slice(cut).to_batches(), rows.slice(cut)["bytes"].nbytes
    if held:
        yield _settle(pa.Table.from_batches(held))


_PIECE = "doc long, start long, windows long, anchor_at long, anchor long, bytes binary"


def _piece_rows(*columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*map(pa.array, columns)], [c.split()[0] for c in _PIECE.split(", ")])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut listed chunks out of their texts, and chunks of crowded anchors into strings."""
    for batch in batches:
        for i in range(0, batch.num_rows, 200):
            part = batch.slice(i, 200)
            lists = part["chunks"]
            fields = lists.flatten()
            start, windows, at, anchor, crowded = (fields.field(c).to_numpy(zero_copy_only=False) for c in ("start", "windows", "anchor_at", "anchor", "crowded"))
            owner = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
            doc = part["doc"].to_numpy()[owner]
            texts = [x.encode() for x in part["text"].to_pylist()]
            pieces = [texts[d][a : a + n + LENGTH - 1] for d, a, n in zip(owner, start, windows)]
            whole = np.flatnonzero(~crowded)
            yield _piece_rows(doc[whole], start[whole], windows[whole], at[whole], anchor[whole], pa.array([pieces[k] for k in whole], pa.binary()))
            crowded = np.flatnonzero(crowded)
            for j in range(0, len(crowded), 50):
                some = crowded[j : j + 50]
                data, base, chunk, inner = _strings([pieces[k] for k in some], windows[some])
                place = base[chunk] + inner
                strings = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, LENGTH)[place])
                hashes = words.range_hashes(words.prefix_hashes(data), place, place + LENGTH).view(np.int64)
                ones = np.ones(len(place), np.int64)
                yield _piece_rows(doc[some][chunk], start[some][chunk] + inner, ones, ones * _ALONE, hashes,
                                  pa.FixedSizeBinaryArray.from_buffers(pa.binary(LENGTH), len(place), [None, pa.py_buffer(strings)]).cast(pa.binary()))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc``, the hash of a row's id and text, and ``start`` and ``stop`` of byte
    ranges that are covered by repeated strings; the ranges may overlap."""
    keyed = _keyed(docs)
    chunks = materialise(keyed.select("doc", "text").mapInArrow(_chunks, _CHUNK), "chunks")
    again = chunks.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = materialise(chunks.join(again, "anchor", "left_semi"), "shared-chunks")

    kinds = shared.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct("doc", "start", "windows", "anchor_at")).alias("one"))
    copies = shared.join(kinds.where("n > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    equal = copies.select("doc", "start", (F.col("start") + F.col("windows") + LENGTH - 1).alias("stop"))

    size = F.sum(F.col("one.windows") + LENGTH - 1)
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), (size > ANCHOR_BYTES).alias("crowded")).where("kinds > 1").select("anchor", "crowded")
    wanted = kinds.join(mixed, "anchor").select("one.*", "anchor", "crowded").groupBy("doc").agg(F.collect_list(F.struct("start", "windows", "anchor_at", "anchor", "crowded")).alias("chunks"))
    pieces = keyed.select("doc", "text").join(wanted, "doc").mapInArrow(_cut, _PIECE)
    partly = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sorted_anchors, "doc long, start long, stop long")
    return equal.union(partly)


def without_repeats(docs: DataFrame) -> DataFrame:
    """For each row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (the removed
    runs) and ``kept``, the bytes that remain."""
    spans = repeated_spans(docs).groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                rows = []
                for text, spans in zip(part["text"].to_pylist(), part["spans"].to_pylist()):
                    data, kept, end, runs = (text or "").encode(), [], 0, 0
                    for span in spans or []:
                        if span["start"] > end or not runs:
                            kept.append(data[end : span["start"]])
                            runs += 1
                        end = max(end, span["stop"])
                    kept = b"".join([*kept, data[end:]])
                    rows.append((len(data), len(data) - len(kept), runs, kept))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return _keyed(docs).join(spans, "doc", "left").select(F.col("doc_id").cast("long"), "text", "spans").mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def deduplicated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document how much of it lies in 200-byte strings that also occur
    elsewhere, and a digest of the rest."""
    return without_repeats(documents(spark, base_dir)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
