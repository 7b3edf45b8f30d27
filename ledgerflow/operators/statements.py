"""From decoded workbook cells to rows ready for the raw table.

A statement workbook is the unit of acceptance: one bad header, one
unparsable cell or one row breaking the raw table's contract rejects the
whole file, and duplicates are only dropped within a file.

Plan shape, built for skew (one file may hold a large share of all rows):
per-file verdicts are computed as the *set of failing file ids* with a
partially aggregated ``distinct`` (one row per file per task reaches the
shuffle) and applied with an anti join.  The failing set is small in
practice, so adaptive execution broadcasts it and the statement rows are
not shuffled at all; when it is large, the join is a sort-merge join whose
skewed partitions adaptive execution splits.  In-file deduplication groups
by the file id *and* all twelve values, so a large file spreads over many
partitions and exact copies collapse in the map-side partial aggregate.
No step sorts or holds a whole file in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import parse_amount, round_whole
from ledgerflow.functions.dates import parse_booking_date, parse_transaction_time
from ledgerflow.functions.text import strip_white_space
from ledgerflow.profile import DEFAULT_PROFILE, StatementProfile
from ledgerflow.schemas import CELL_COLUMNS, RAW_COLUMNS

FILE_ID = "file_id"
BAD_CELL = "_bad_cell"


def failing_files(df: DataFrame, failing: Column) -> DataFrame:
    """Distinct ids of files with at least one row where ``failing`` holds."""
    return df.where(failing).select(FILE_ID).distinct()


def without_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of ``df`` whose file is not in ``files`` (an anti join)."""
    return df.join(files, FILE_ID, "left_anti")


def _str_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def _header_checks(profile: StatementProfile) -> tuple[Column, Column]:
    known = _str_array(profile.header_names)
    required = _str_array(profile.required_headers)
    headers = F.coalesce(F.col("headers"), F.array().cast("array<string>"))
    missing = F.filter(required, lambda h: ~F.array_contains(headers, h))
    unknown = F.array_distinct(F.filter(headers, lambda h: ~F.array_contains(known, h)))
    return missing, unknown


def headers_ok(profile: StatementProfile = DEFAULT_PROFILE) -> Column:
    """True when a workbook's header row has every required known header and
    no unknown one (computed from the ``headers`` column)."""
    missing, unknown = _header_checks(profile)
    return (F.size(missing) == 0) & (F.size(unknown) == 0)


def validate_headers(files: DataFrame, profile: StatementProfile = DEFAULT_PROFILE) -> DataFrame:
    """Check each workbook's header row against the known headers.

    ``missing`` lists required known headers absent from the file (known
    order); ``unknown`` lists the file's headers that are not known (sheet
    order, each once).  Matching is exact.  ``ok`` when both are empty.
    """
    missing, unknown = _header_checks(profile)
    return files.select(
        FILE_ID,
        missing.alias("missing"),
        unknown.alias("unknown"),
        headers_ok(profile).alias("ok"),
    )


def map_headers(files: DataFrame, profile: StatementProfile = DEFAULT_PROFILE) -> DataFrame:
    """Each workbook's header cells renamed to raw column names, in sheet
    order; a header the profile does not know keeps its text."""
    lookup = F.create_map(*[F.lit(x) for pair in profile.headers for x in pair])
    headers = F.coalesce(F.col("headers"), F.array().cast("array<string>"))
    return files.select(
        FILE_ID,
        F.transform(headers, lambda h: F.coalesce(F.try_element_at(lookup, h), h)).alias("columns"),
    )


def scan_statements(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Decoded cells of every listed workbook, exactly as stored, with the
    file's path.  Rows of unlisted files are dropped."""
    return rows.join(files.select(FILE_ID, "path"), FILE_ID, "inner").select(
        FILE_ID, "path", "row_no", *CELL_COLUMNS
    )


def direction_code(cell: Column, profile: StatementProfile = DEFAULT_PROFILE) -> Column:
    """The direction word mapped to IN / OUT by exact comparison; anything
    else, including other case, accents, Unicode form or spacing, is NULL."""
    lookup = F.create_map(*[F.lit(x) for pair in profile.direction_words for x in pair])
    return F.try_element_at(lookup, cell)


def recode_direction(rows: DataFrame, profile: StatementProfile = DEFAULT_PROFILE) -> DataFrame:
    return rows.select(FILE_ID, "row_no", direction_code(F.col("direction"), profile).alias("direction"))


def type_cells(scan: DataFrame, profile: StatementProfile = DEFAULT_PROFILE) -> DataFrame:
    """Parse both dates and the signed amount, recode the direction, and flag
    rows holding a non-NULL date or amount cell that does not parse."""
    ts_text, bd_text, amt_text = F.col("transactions_date"), F.col("booking_date"), F.col("amount")
    ts = parse_transaction_time(ts_text)
    bd = parse_booking_date(bd_text)
    amt = parse_amount(amt_text)
    bad = (
        (ts_text.isNotNull() & ts.isNull())
        | (bd_text.isNotNull() & bd.isNull())
        | (amt_text.isNotNull() & amt.isNull())
    )
    return scan.withColumns(
        {
            BAD_CELL: bad,
            "transactions_date": ts,
            "booking_date": bd,
            "amount": amt,
            "direction": direction_code(F.col("direction"), profile),
        }
    )


def keep_parsable_files(typed: DataFrame) -> DataFrame:
    """Rows of files in which every date and amount cell parsed."""
    return without_files(typed, failing_files(typed, F.col(BAD_CELL))).drop(BAD_CELL)


def coerce_types(scan: DataFrame, profile: StatementProfile = DEFAULT_PROFILE) -> DataFrame:
    return keep_parsable_files(type_cells(scan, profile))


def stamp_lineage(df: DataFrame, ingested_at: Column) -> DataFrame:
    """Add ``_source_file`` (the path after its last '/', unchanged) and
    ``_ingested_at`` (one instant for the whole run)."""
    return df.withColumns(
        {
            "_source_file": F.substring_index(F.col("path"), "/", -1),
            "_ingested_at": ingested_at.cast("timestamp"),
        }
    )


def dedup_rows(typed: DataFrame, carry: tuple[str, ...] = ("path",)) -> DataFrame:
    """One row per group of rows of the same file equal in all twelve values
    (NULL equals NULL), with the group's smallest ``row_no`` and its size.

    ``carry`` names per-file columns (functionally dependent on file_id)
    kept through the grouping.  Grouping keys start with ``file_id``, so an
    input already partitioned by file is aggregated without a shuffle."""
    keys = [FILE_ID, *[c for c in carry if c in typed.columns], *CELL_COLUMNS]
    aggs = [F.count(F.lit(1)).alias("copies")]
    if "row_no" in typed.columns:
        aggs.insert(0, F.min("row_no").alias("row_no"))
    return typed.groupBy(*keys).agg(*aggs)


def clean_values(df: DataFrame) -> DataFrame:
    """Unsigned amount (decimals kept); counterparty name and description
    stripped of surrounding Unicode white space (all-blank becomes '')."""
    return df.withColumns(
        {
            "amount": F.abs(F.col("amount")),
            "counterparty_name": strip_white_space(F.col("counterparty_name")),
            "description": strip_white_space(F.col("description")),
        }
    )


def contract_violation(profile: StatementProfile = DEFAULT_PROFILE, strict: bool = False) -> Column:
    """True for a row the raw table would refuse: a required column NULL
    (after rounding the amount) or a text longer than its limit."""
    required = [
        (round_whole(F.col(c)) if c == "amount" else F.col(c)).isNull()
        for c in profile.required_columns(strict)
    ]
    too_long = [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in profile.text_limits]
    cond = required[0]
    for c in required[1:] + too_long:
        cond = cond | c
    return cond


def contract_verdicts(
    clean: DataFrame, profile: StatementProfile = DEFAULT_PROFILE, strict: bool = False
) -> DataFrame:
    """One row per file: its (deduplicated) rows, the rows violating the
    contract, and ``ok`` when there are none."""
    return (
        clean.groupBy(FILE_ID)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(contract_violation(profile, strict)).alias("violations"),
        )
        .withColumn("ok", F.col("violations") == 0)
    )


def to_raw_layout(clean: DataFrame) -> DataFrame:
    """Round the amount half away from zero and keep the fourteen raw columns."""
    return clean.withColumn("amount", round_whole(F.col("amount"))).select(*RAW_COLUMNS)


def file_failures(
    typed: DataFrame, profile: StatementProfile = DEFAULT_PROFILE, strict: bool = False
) -> DataFrame:
    """One row per file with a bad cell or a row breaking the contract:
    ``file_id``, ``bad_cell`` and ``violating``.

    The contract is checked before deduplication: copies share all their
    values, so a file has a violating row after deduplication exactly when
    it has one before.  Partially aggregated: one row per failing file per
    task reaches the shuffle."""
    flags = clean_values(typed).select(
        FILE_ID, F.col(BAD_CELL).alias("_b"), contract_violation(profile, strict).alias("_v")
    )
    # Aggregate every file, then keep the failing ones: filtering first would
    # evaluate the parsing expressions twice per row.
    return (
        flags.groupBy(FILE_ID)
        .agg(F.bool_or("_b").alias("bad_cell"), F.bool_or("_v").alias("violating"))
        .where(F.col("bad_cell") | F.col("violating"))
    )


def accepted_statement_rows(
    files: DataFrame,
    rows: DataFrame,
    ingested_at: Column,
    profile: StatementProfile = DEFAULT_PROFILE,
    strict: bool = False,
) -> DataFrame:
    """The whole per-file ingestion as one lazy plan: rows of files with
    valid headers, parsable cells and no contract breach, deduplicated within
    each file, cleaned, rounded and stamped, in raw layout.  Failing files are
    found before the join with the listing, so at most one join moves the rows."""
    listed = files.where(headers_ok(profile)).select(FILE_ID, "path")
    typed = type_cells(rows.join(listed, FILE_ID, "inner"), profile)
    failing = file_failures(type_cells(rows, profile), profile, strict).select(FILE_ID)
    kept = without_files(typed, failing).drop(BAD_CELL)
    clean = clean_values(dedup_rows(kept))
    return to_raw_layout(stamp_lineage(clean, ingested_at))


def file_rejections(
    files: DataFrame, rows: DataFrame, profile: StatementProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Every listed file that ingestion would not load, with the first reason
    that applies and how many rows caused it:

    * ``header`` -- the header row is not ok (bad_rows 0);
    * ``cell``   -- rows holding a non-NULL date or amount cell that does not parse;
    * ``contract`` -- deduplicated rows breaking the raw table's contract.
    """
    scan = rows.join(files.select(FILE_ID, "path"), FILE_ID, "inner")
    typed = type_cells(scan, profile)
    # One partially aggregated pass.  Violations count after in-file deduplication: distinct
    # violating rows, compared on their values before cleaning (as deduplication does) and
    # judged on their values after it.  Of a task's other rows one for each file is shuffled.
    cleaned = ("counterparty_name", "description", "amount")
    kept = typed.withColumns({f"_orig_{c}": F.col(c) for c in cleaned})
    flagged = clean_values(kept).withColumn("_violates", contract_violation(profile))
    originals = [F.col(f"_orig_{c}").alias(c) if c in cleaned else F.col(c) for c in CELL_COLUMNS]
    violating = F.when(F.col("_violates") & ~F.col(BAD_CELL), F.struct(*originals))
    stats = flagged.groupBy(FILE_ID).agg(
        F.count_if(F.col(BAD_CELL)).alias("bad_cell_rows"), F.count_distinct(violating).alias("violations"))
    judged = (
        files.select(FILE_ID, "path", headers_ok(profile).alias("header_ok"))
        .join(stats, FILE_ID, "left")
        .select(
            FILE_ID,
            "path",
            F.when(~F.col("header_ok"), F.lit("header"))
            .when(F.col("bad_cell_rows") > 0, F.lit("cell"))
            .when(F.col("violations") > 0, F.lit("contract"))
            .alias("reason"),
            F.when(~F.col("header_ok"), F.lit(0).cast("bigint"))
            .when(F.col("bad_cell_rows") > 0, F.col("bad_cell_rows").cast("bigint"))
            .otherwise(F.col("violations").cast("bigint"))
            .alias("bad_rows"),
        )
    )
    return judged.where(F.col("reason").isNotNull())


def without_reloads(raw: DataFrame) -> DataFrame:
    """One raw row for each combination of the twelve statement values: the one loaded
    first.  Rows without a load time are older than all others; ties go to the
    smallest file name, NULL first.  Copies collapse before the shuffle."""
    first = F.min(F.struct("_ingested_at", "_source_file")).alias("_first")
    return raw.groupBy(*CELL_COLUMNS).agg(first).select(*CELL_COLUMNS, "_first._source_file", "_first._ingested_at")
