"""Near-duplicate documents by an LSH forest over MinHash signatures.

Documents are sets of distinct word shingles.  A signature gives several orders:
in each, documents are sorted by their own few minima, so that similar ones share
a long prefix and stand side by side.  The nearest neighbours in each order are
the candidates.  How deep a shared prefix reaches follows from the region: where
many documents are alike, neighbours agree in all minima; where few are, a
prefix of ``MIN_PREFIX`` is enough.  Candidates are confirmed on the full sets.
Where neighbours turn out not to be linked, a document may still resemble any other of
the region. There the full sets of all rows outside the region's largest group are compared with
those of the whole region, in blocks that spread over the cluster. In regions of several blocks,
the most typical rows are compared with all others first: copies of one template are then
one group before the rest is compared.

Documents with equal sets are one node from the start, so a text copied a
million times costs one node, and neighbours are taken from a range-partitioned
sort, so no group of similar documents has to fit one task.

Defined results for odd rows: a text without words (null, empty or only white
space) has an empty set and is linked with nothing; a text with fewer words than
a shingle has one shingle, its whole word sequence; rows that repeat a
``doc_id`` count as one document; rows without ``doc_id`` take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import words
from ledgerflow.llm.components import components
from ledgerflow.llm.tables import documents, stored
from ledgerflow.sources.tables import broadcast_if_few

ORDERS, DEPTH, MIN_PREFIX = 20, 6, 4
#: So many rows after each row of an order are its candidates.
NEIGHBOURS = 4
#: A part of a region holds about so many shingles; each row counts as ``ROW`` more, so that
#: the number of pairs in a block is bounded too.
PART, ROW = 1 << 21, 1024
#: So many typical rows of a large region are compared with all others first.
CENTRES = 8

_FACTORS = np.random.default_rng(10).integers(1, 1 << 63, (ORDERS * DEPTH, 1), dtype=np.uint64) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minima of a set under ``ORDERS * DEPTH`` hash functions, 32 bits each."""
    out = np.full(ORDERS * DEPTH, 0xFFFFFFFF, np.uint64)
    for i in range(0, len(shingles), 1 << 14):  # keeps the product small for very long texts
        out = np.minimum(out, ((shingles[i : i + (1 << 14)] * _FACTORS) >> np.uint64(32)).min(axis=1))
    return out.astype(">u4")  # as bytes these sort like the numbers


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    for _, data, offsets in words.blocks(texts):
        hashes, begins = words.word_hashes(data, offsets)
        for a, b in zip(begins[:-1], begins[1:]):
            yield np.unique(words.shingle_hashes(hashes[a:b], size))


def set_digest(shingles: np.ndarray) -> bytes:
    """128 bits that stand for a whole set."""
    return np.array([words.mix(shingles + np.uint64(k)).sum() for k in (1, 2)], np.uint64).tobytes()


def fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the set and its ``signature``; the
    last two are null for an empty set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), set_digest(s), signature(s).tobytes()) if len(s) else (0, None, None) for s in shingle_sets(batch["text"], size)]
            n, digests, signatures = zip(*sets) if sets else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "digest", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, digest binary, signature binary")


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by order, prefix and node: pairs of near rows that share at
    least ``MIN_PREFIX`` minima, with the shared length. The first and last rows of
    a partition are returned too, without a partner: their neighbours may be in the
    next one."""
    names = ["a", "b", "shared", "tree", "prefix"]
    tail = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if tail is None else [tail, batch]).combine_chunks()
        node, tree = rows["node"].to_numpy(), rows["tree"].to_numpy()
        minima = np.frombuffer(b"".join(rows["prefix"].to_pylist()), ">u4").reshape(-1, DEPTH)
        if tail is None:
            yield _edge(rows.slice(0, NEIGHBOURS), names)
        for step in range(1, min(NEIGHBOURS, len(node) - 1) + 1):
            same = np.logical_and.accumulate(minima[step:] == minima[:-step], axis=1).sum(axis=1) * (tree[step:] == tree[:-step])
            near = np.flatnonzero(same >= MIN_PREFIX)
            a, b = node[near], node[near + step]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(same[near].astype(np.int32)), pa.nulls(len(near), pa.int32()), pa.nulls(len(near), pa.binary())], names)
        tail = rows.slice(max(0, len(node) - NEIGHBOURS)).to_batches()[0]
    if tail is not None:
        yield _edge(pa.Table.from_batches([tail]), names)


def _edge(rows: pa.Table, names: list[str]) -> pa.RecordBatch:
    rows = rows.combine_chunks()
    part = lambda c: rows[c].combine_chunks() if isinstance(rows[c], pa.ChunkedArray) else rows[c]
    return pa.RecordBatch.from_arrays([part("node"), pa.nulls(rows.num_rows, pa.int64()), pa.nulls(rows.num_rows, pa.int32()), part("tree"), part("prefix")], names)


def candidates(nodes: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of ``nodes`` (``node``, ``signature``) that are neighbours in
    some order, and their ``support``: the minima they share there, summed."""
    schema = "a long, b long, shared int, tree int, prefix binary"
    order = ("tree", "prefix", "node")
    rows = nodes.select("node", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("tree"), "signature").select(
        "node", "tree", F.expr(f"substring(signature, tree * {4 * DEPTH} + 1, {4 * DEPTH})").alias("prefix"))
    found = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, schema))
    # a few rows for each partition, so one task can hold them
    edges = found.where("b IS NULL").select(F.col("a").alias("node"), "tree", "prefix").coalesce(1).sortWithinPartitions(*order)
    pairs = found.union(edges.mapInArrow(_neighbours, schema)).where("a < b")
    return pairs.groupBy("a", "b").agg(F.sum("shared").alias("support"))


def _regions(nodes: DataFrame) -> DataFrame:
    """Each node once for every order, with its region there: the nodes that share
    the first ``MIN_PREFIX`` minima."""
    region = F.expr(f"xxhash64(tree, substring(signature, tree * {4 * DEPTH} + 1, {4 * MIN_PREFIX}))")
    rows = nodes.select("node", "group", "weight", "signature", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("tree"))
    return rows.select("node", "group", "weight", region.alias("region"))


def mixed_regions(nodes: DataFrame, apart: DataFrame) -> DataFrame:
    """The rows of all regions with nodes of several groups. Somewhere in such a region two
    neighbours are of different groups, so the unlinked neighbours ``apart`` (``a``, ``b``) lead to all."""
    ends = apart.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    found = _regions(nodes.join(ends, "node", "left_semi")).groupBy("region").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    return _regions(nodes).join(broadcast_if_few(stored(found.where("low <> high").select("region"))), "region", "left_semi")


def _parted(rows: DataFrame) -> DataFrame:
    """The rows of regions that still have several groups, with the number of ``parts`` of the
    region and of ``rest_parts`` of what is outside its largest group, and the row's place in both."""
    groups = rows.groupBy("region", "group").agg(F.sum("weight").alias("weight"))
    sizes = groups.groupBy("region").agg(F.max_by("group", F.struct("weight", "group")).alias("largest"), F.sum("weight").alias("all"), F.max("weight").alias("most"))
    parts = sizes.where("all > most").selectExpr("region", "largest", f"1 + all div {PART} AS parts", f"1 + (all - most) div {PART} AS rest_parts")
    return rows.join(parts, "region").selectExpr("*", "pmod(xxhash64(node), parts) AS part", "pmod(xxhash64(node, 1), rest_parts) AS rest_part")


def _typical(rows: pa.Table) -> pa.Table:
    """The rows of a part that share most minima with its other rows."""
    minima = np.frombuffer(b"".join(rows["signature"].to_pylist()), ">u4").reshape(rows.num_rows, -1)
    shared = np.zeros(rows.num_rows)
    for values in minima.T:
        _, number, count = np.unique(values, return_inverse=True, return_counts=True)
        shared += count[number] / rows.num_rows
    best = np.argsort(-shared, kind="stable")[:CENTRES]
    return rows.select(["region", "parts", "node", "group"]).take(pa.array(best)).append_column("shared", pa.array(shared[best]))


def with_centres(parted: DataFrame, nodes: DataFrame) -> DataFrame:
    """Blocks in which the most typical rows of each region meet every other row of it."""
    signed = parted.join(nodes.select("node", "signature"), "node").select("region", "part", "parts", "node", "group", "signature")
    typical = signed.groupBy("region", "part").applyInArrow(_typical, "region long, parts long, node long, group long, shared double")
    best = typical.groupBy("region", "parts").agg(F.slice(F.sort_array(F.collect_list(F.struct("shared", "node", "group")), False), 1, CENTRES).alias("best"))
    centres = best.select("region", "parts", F.explode("best").alias("one")).selectExpr("region", "explode(sequence(0, parts - 1)) AS block", "one.node", "one.group", "true AS asks")
    return parted.selectExpr("region", "part AS block", "node", "group", "false AS asks").union(centres)


def with_all(parted: DataFrame) -> DataFrame:
    """Blocks in which every row outside its region's largest group meets every other row of the region."""
    met = "transform(sequence(0, rest_parts - 1), i -> i * parts + part)"
    asking = "transform(sequence(0, parts - 1), j -> rest_part * parts + j)"
    blocks = parted.selectExpr("*", f"explode(IF(group = largest, {met}, array_union({met}, {asking}))) AS block")
    return blocks.selectExpr("region", "block", "node", "group", "group <> largest AND block div parts = rest_part AS asks")


def links_between(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compares the full set of every row that ``asks`` with all others of its block. Returns
    links ``a``, ``b`` that join the groups found to belong together, no more than it takes."""

    def run(rows: pa.Table) -> pa.Table:
        node, asking = rows["node"].to_numpy(), np.flatnonzero(rows["asks"].to_numpy())
        group = np.unique(rows["group"].to_numpy(), return_inverse=True)[1]
        shingles = rows["shingles"].to_pylist()
        size = np.array([len(x) // 8 for x in shingles])
        common = shared_counts(np.frombuffer(b"".join(shingles), np.uint64), size, asking)
        a, b = [], []
        for i, both in zip(asking, common):
            both = both.astype(np.int64)
            linked = np.flatnonzero((100 * both >= percent * (size[i] + size - both)) & (group != group[i]))
            if len(linked):
                others, first = np.unique(group[linked], return_index=True)
                a += [node[i]] * len(first)
                b += node[linked[first]].tolist()
                group[np.isin(group, others)] = group[i]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return blocks.join(sets, "node").groupBy("region", "block").applyInArrow(run, "a long, b long")


def shared_counts(values: np.ndarray, size: np.ndarray, asking: np.ndarray, width: int = 2048) -> np.ndarray:
    """How many values each of the sets ``asking`` has in common with every set; ``values`` holds
    all sets, one after the other."""
    owner = np.repeat(np.arange(len(size)), size)
    _, code, count = np.unique(values, return_inverse=True, return_counts=True)
    repeated = count[code] > 1
    owner, code = owner[repeated], (np.cumsum(count > 1) - 1)[code[repeated]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    common = np.zeros((len(asking), len(size)), np.float32)  # exact up to 2**24
    for first in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        low, high = np.searchsorted(code, [first, first + width])
        has = np.zeros((len(size), min(width, int(code[-1]) + 1 - first)), np.float32)
        has[owner[low:high], code[low:high] - first] = 1
        common += has[asking] @ has.T
    common[np.arange(len(asking)), asking] = size[asking]
    return common


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose full sets have a Jaccard similarity of at least ``percent``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return pairs.select("a", "b").join(one, "a").join(other, "b").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    reachable over links, for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    prints = stored(fingerprints(docs, size))
    nodes = prints.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature"), (F.first("n_shingles") + ROW).alias("weight"))
    pairs = stored(candidates(nodes))

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([s.tobytes() for s in shingle_sets(batch["text"], size)], pa.binary())], ["node", "shingles"])

    def grouped(groups: DataFrame, links: DataFrame) -> DataFrame:
        return components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))

    def between(pairs: DataFrame, groups: DataFrame) -> DataFrame:
        of = lambda side: groups.select(F.col("node").alias(side), F.col("component").alias(f"{side}_group"))
        return pairs.join(of("a"), "a", "left").join(of("b"), "b", "left").where("coalesce(a_group, a) <> coalesce(b_group, b)").select("a", "b")

    # First each node with its best partner: that joins most of every group.
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    near = stored(docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi").mapInArrow(sets_of, "node long, shingles binary"))
    sides = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "support"))
    best = sides.groupBy("a").agg(F.max_by("b", F.struct("support", -F.col("b"))).alias("b"))
    groups = components(stored(confirmed(best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), near, percent)))

    # Then what is still apart in a region, other candidates included. All its nodes have neighbours, so ``near`` has their sets.
    placed = nodes.join(groups, "node", "left").select("node", "signature", "weight", F.coalesce("component", "node").alias("group"))
    mixed = stored(mixed_regions(placed, between(pairs, groups)))
    large = stored(_parted(mixed).where("parts > 1"))
    if not large.isEmpty():
        groups = grouped(groups, stored(links_between(with_centres(large, nodes), near, percent)))
        mixed = stored(mixed.drop("group").join(groups, "node", "left").select("region", "node", "weight", F.coalesce("component", "node").alias("group")))
    groups = grouped(groups, stored(links_between(with_all(_parted(mixed)), near, percent)))

    # by digest, as copies with equal sets share their node
    named = nodes.select("digest", "node").join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document the group of near copies it belongs to, on 4-word
    shingles at a similarity of 0.8, and whether it is the one to keep."""
    found = near_duplicates(documents(spark, base_dir), size=4, percent=80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
