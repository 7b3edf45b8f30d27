"""Repair the turn order of conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user's and an
assistant's turn, or nothing at all.  Turns can be kept, given another role or deleted, and
empty turns can be inserted.  The cheapest way is found by weighted interval parsing: for every
span of turns there is one cell for each pair of "what came before" and "what came last", which
holds the least (cost, audit) of all edits between them.  A span's cells are combined from those of
its two halves, from single turns up to whole conversations.

As the cells of any two neighbouring spans can be combined, a conversation may lie in
several partitions: each makes the cells of its own part, and only those meet.

Defined results for odd rows: a null role or text counts as one space; rows without
``turn`` come first; rows of one turn are taken by role and text digest; rows without
``conv_id`` take no part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored

KEEP, REROLE, DELETE, INSERT = "KRDI"
RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: What came last in a conversation: nothing yet, or a turn by the role of that initial.
START, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
#: Which turn may follow what.
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: The least cost and its audit, by what came before a span and what came last in it.
Cells = dict[tuple[str, str], tuple[int, str]]


def joined(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans together. Equal costs go to the audit that sorts first.
    Audits of one cost are never the start of one another, so the best halves make the best whole."""
    out: Cells = {}
    for (before, middle), (cost, audit) in left.items():
        for (again, last), (more, rest) in right.items():
            if again == middle:
                found = (cost + more, audit + rest)
                out[before, last] = min(out.get((before, last), found), found)
    return out


def _insertions() -> Cells:
    """The cells of a span without turns: what insertions alone can do."""
    one = {(before, last): (INSERT_COST, INSERT) for before, after in FOLLOWS.items() for last in after if last in ROLES}
    none = {(x, x): (0, "") for x in FOLLOWS}
    return joined(none | one, none | one)


NO_TURN = _insertions()


@lru_cache(256)
def of_turn(initial: str, fault: str | None) -> Cells:
    """The cells of a single turn, with insertions on both sides."""
    cells: Cells = {(x, x): (DELETE_COST, DELETE) for x in FOLLOWS}
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for before, after in FOLLOWS.items():
            for last in after:
                if last == initial:
                    cells[before, last] = (extra, KEEP)
                elif last in ROLES:
                    cells[before, last] = (RELABEL_COST + extra, REROLE)
    return reduce(joined, (NO_TURN, cells, NO_TURN))


@dataclass
class Span:
    """Neighbouring turns of a conversation: how many, their cells, the initials of the first and
    last role, and how many neighbours have roles that can't follow each other."""

    turns: int
    cells: Cells
    first: str
    last: str
    illegal: int = 0

    def __add__(self, other: Span) -> Span:
        meets = self.last + other.first not in ("su", "ua", "au")
        return Span(self.turns + other.turns, joined(self.cells, other.cells), self.first, other.last, self.illegal + other.illegal + meets)


def whole(spans: Iterable[Span]) -> Span:
    """All spans as one. Spans of equal length are combined first, so that a turn takes part in
    few of the combinations however long the conversation is."""
    open_spans: list[Span] = []
    for span in spans:
        open_spans.append(span)
        while len(open_spans) > 1 and open_spans[-2].turns <= open_spans[-1].turns:
            last = open_spans.pop()
            open_spans[-1] += last
    while len(open_spans) > 1:
        last = open_spans.pop()
        open_spans[-1] += last
    return open_spans[0]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[dict]]]:
    """Rows sorted by ``conv_id``, one conversation after the other; none is held whole."""
    rows = (row for batch in batches for i in range(0, batch.num_rows, 1000) for row in batch.slice(i, 1000).to_pylist())
    ahead = next(rows, None)

    def conversation(conv_id: int) -> Iterator[dict]:
        nonlocal ahead
        while ahead is not None and ahead["conv_id"] == conv_id:
            yield ahead
            ahead = next(rows, None)

    while ahead is not None:
        conv_id = ahead["conv_id"]
        run = conversation(conv_id)
        yield conv_id, run
        for _ in run:  # what the caller left
            pass


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(zip(*rows), schema)], schema=schema)


_CELL = pa.struct([("before", pa.string()), ("last", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])
_SPAN = pa.schema([("conv_id", pa.int64()), ("turns", pa.int64()), ("cells", pa.list_(_CELL)), ("first", pa.string()), ("last", pa.string()), ("illegal", pa.int64())])
_SPAN_TYPE = "conv_id long, turns long, cells array<struct<before: string, last: string, cost: long, audit: string>>, first string, last string, illegal long"


def _spans_of_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def spans() -> Iterator[tuple]:
        for conv_id, rows in _runs(batches):
            span = whole(Span(1, of_turn(row["initial"], row["fault"]), row["initial"], row["initial"]) for row in rows)
            cells = [{"before": before, "last": last, "cost": cost, "audit": audit} for (before, last), (cost, audit) in span.cells.items()]
            yield conv_id, span.turns, cells, span.first, span.last, span.illegal

    return _batches(spans(), _SPAN)


_AUDIT = pa.schema([("conv_id", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])


def _audits_of_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def audits() -> Iterator[tuple]:
        for conv_id, rows in _runs(batches):
            span = whole(Span(row["turns"], {(c["before"], c["last"]): (c["cost"], c["audit"]) for c in row["cells"]}, row["first"], row["last"], row["illegal"]) for row in rows)
            yield conv_id, span.illegal, *min(span.cells[START, last] for last in (START, ASSISTANT) if (START, last) in span.cells)

    return _batches(audits(), _AUDIT)


def with_faults(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with the first ``fault`` of each row,
    if any, the role's ``initial`` and a ``digest`` of the text."""
    text = F.coalesce("text", F.lit(" "))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    visible = r"[^\x20\x09-\x0D]"
    cut = r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*\z"
    small = rows.select("conv_id", "turn", "role", "digest", F.col("text").rlike(visible).alias("visible"), F.col("text").rlike(cut).alias("cut"))
    fault = F.when(~F.col("visible"), F.lit(BLANK)).when(again, F.lit(DUPLICATE)).when(F.col("cut"), F.lit(TRUNCATED))
    return small.select("conv_id", "turn", "role", "digest", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))


_ORDER = ("conv_id", "turn", "role", "digest")


def audits(faulty: DataFrame) -> DataFrame:
    """For each conversation of ``faulty`` (see :func:`with_faults`) the ``cost`` of its cheapest
    repair, the ``audit`` of its edits in order, and how many neighbours are ``illegal``."""
    parts = faulty.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER).select("conv_id", "initial", "fault").mapInArrow(_spans_of_turns, _SPAN_TYPE)
    spans = stored(parts.withColumn("place", F.monotonically_increasing_id()))  # grows with the sorted order, also across partitions
    met = spans.repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place")
    return met.mapInArrow(_audits_of_spans, "conv_id long, illegal long, cost long, audit string")


_TURN = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def turns() -> Iterator[tuple]:
        for conv_id, rows in _runs(batches):
            last, place = START, 0
            for edit in next(rows)["audit"]:
                row = None if edit == INSERT else next(rows)
                if edit == DELETE:
                    continue
                role = row["role"] if edit == KEEP else ROLES[ASSISTANT if last == USER else USER]
                yield conv_id, place, edit, role, row["text"] if row else ""
                last, place = role[:1], place + 1

    return _batches(turns(), _TURN)


def repaired(turns: DataFrame, audited: DataFrame) -> DataFrame:
    """The turns that the ``audit`` of each conversation in ``audited`` leaves or adds: ``conv_id``,
    ``place`` from 0, ``edit``, ``role`` and ``text``. A conversation's turns
    follow each other in one partition, through which they pass one by one."""
    none = [F.lit(None).cast(kind).alias(name) for name, kind in (("turn", "long"), ("role", "string"), ("digest", "binary"), ("text", "string"))]
    plans = audited.select("conv_id", F.lit(0).alias("kind"), *none, "audit")
    text = F.coalesce("text", F.lit(" "))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.lit(1).alias("kind"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"), F.lit(None).cast("string").alias("audit"))
    together = plans.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "digest")
    return together.select("conv_id", "role", "text", "audit").mapInArrow(_edited, "conv_id long, place long, edit string, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple]:
        for conv_id, rows in _runs(batches):
            total = sha256()
            for row in rows:
                total.update(("\n" * (row["place"] > 0) + f"{row['role']}:{row['text']}").encode())
            yield conv_id, total.hexdigest()

    return _batches(digests(), pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]))


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``turns``: missing turn numbers (``gaps``), rows by fault,
    ``illegal`` neighbours, the ``cost`` and ``audit`` of the cheapest repair, and a digest of the
    repaired ``role:text`` lines."""
    faulty = stored(with_faults(turns))
    audited = stored(audits(faulty))
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    # first by turn: a long conversation is spread, and its copies of a turn are one row
    by_turn = faulty.groupBy("conv_id", "turn").agg(count(BLANK), count(DUPLICATE), count(TRUNCATED))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    counts = by_turn.groupBy("conv_id").agg(gaps, *(F.sum(x).alias(x) for x in (BLANK, DUPLICATE, TRUNCATED)))
    digests = repaired(turns, audited).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    return counts.join(audited, "conv_id").join(digests, "conv_id", "left").select(
        "conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit",
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
