"""End-to-end jobs: statement ingestion into the raw table, and the gated
rebuild of the staged, classified and mart layers.

Ingestion runs as three Spark stages separated by snapshot folders:

1. decode and type the cells; find the files with a bad cell or a contract
   breach (a small per-file table, materialised and broadcast when its
   measured size allows); drop bad-cell files and mark breaching ones; the
   **raw snapshot** is written;
2. in-file deduplication (the only shuffle of statement rows, keyed by file
   and all values, with copies collapsed map-side; rows whose digest occurs
   once stay where they are) and cleaning; the **clean snapshot** is written;
3. accepted rows are rounded and appended to the raw table as one new batch
   folder (no shuffle).

The snapshots double as lineage cuts in shared storage: a lost executor
recomputes from the previous snapshot, not from the workbooks.

The refresh publishes the staged and classified layers as catalog views over
the raw table, evaluates the eighteen gate checks (one fused aggregate plus
one key-uniqueness shuffle), and only when every check passes writes the
seven marts, each to a new version folder that the catalog switches to after
the write committed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas
from ledgerflow.operators import marts as M
from ledgerflow.operators import quality as Q
from ledgerflow.operators import statements as S
from ledgerflow.operators import transactions as X
from ledgerflow.plans.layers import LAYERS_CTE_SQL
from ledgerflow.plans.quality import QUALITY_REPORT_SQL, gated_report_sql
from ledgerflow.profile import DEFAULT_PROFILE, StatementProfile
from ledgerflow.session import prepare, run_folder, utc_now, utc_stamp
from ledgerflow.sources import catalog
from ledgerflow.sources.key_table import KeyTable
from ledgerflow.sources.raw_table import RawTable
from ledgerflow.sources.snapshots import CLEAN_PREFIX, RAW_PREFIX, read_snapshot, write_snapshot
from ledgerflow.sources.tables import (
    broadcast_if_few,
    broadcast_if_small,
    export_files,
    export_rows,
    is_small,
    ledger_raw,
    materialise,
    raw_with_history,
    table_path,
)

HEADER_OK = "_header_ok"
CONTRACT_OK = "_contract_ok"

# Snapshot files: the fourteen raw-layout columns, then working columns.
SNAPSHOT_FILE = T.StructType(
    list(schemas.SNAPSHOT.fields)
    + [
        T.StructField("file_id", T.LongType()),
        T.StructField(HEADER_OK, T.BooleanType()),
        T.StructField(CONTRACT_OK, T.BooleanType()),
    ]
)
_SNAPSHOT_COLUMNS = tuple(schemas.SNAPSHOT.fieldNames())


def _instant_literal(instant: dt.datetime):
    return F.lit(instant.isoformat(sep=" ")).cast("timestamp")


def typed_snapshot_rows(
    files: DataFrame,
    rows: DataFrame,
    instant: dt.datetime,
    profile: StatementProfile = DEFAULT_PROFILE,
    strict: bool = False,
) -> DataFrame:
    """Stage 1: rows of every file whose date and amount cells all parse,
    typed and stamped, with the file id, its header verdict and its
    contract verdict.  The file listing and the failing files are small
    per-file tables, broadcast when their measured size allows (the
    failing files, computed from the rows, are materialised first), so the
    statement rows themselves are not shuffled in this stage."""
    listed = broadcast_if_few(
        files.select("file_id", "path", S.headers_ok(profile).alias(HEADER_OK))
    )
    typed = S.type_cells(rows.join(listed, "file_id"), profile)
    failures = broadcast_if_small(S.file_failures(typed, profile, strict), "file-failures")
    judged = (
        typed.join(failures, "file_id", "left")
        .where(~F.coalesce(F.col("bad_cell"), F.lit(False)))
        .withColumn(CONTRACT_OK, ~F.coalesce(F.col("violating"), F.lit(False)))
    )
    return S.stamp_lineage(judged, _instant_literal(instant)).select(
        *_SNAPSHOT_COLUMNS, "file_id", HEADER_OK, CONTRACT_OK
    )


def _row_digest():
    return F.xxhash64("file_id", *schemas.CELL_COLUMNS).alias("_digest")


def repeated_digests(typed: DataFrame) -> DataFrame | None:
    """Digests that several of the stored rows have, to be broadcast; None if they are too many."""
    counts = typed.groupBy(_row_digest()).count()
    repeated = materialise(counts.where("count > 1").select("_digest"), "repeated-digests")
    return F.broadcast(repeated) if is_small(repeated) else None


def cleaned_snapshot_rows(typed: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Stage 2: one row per in-file duplicate group, cleaned.  The only
    shuffle of statement rows in the whole ingestion: keyed by the file and
    all twelve values, with copies collapsed map-side.  With the rows'
    :func:`repeated_digests`, only rows that can have a copy are shuffled."""
    carry = ("_source_file", "_ingested_at", HEADER_OK, CONTRACT_OK)
    columns = (*_SNAPSHOT_COLUMNS, "file_id", HEADER_OK, CONTRACT_OK)
    if repeated is None:
        rows = S.dedup_rows(typed, carry=carry)
    else:
        marked = typed.withColumn("_digest", _row_digest())
        single = marked.join(repeated, "_digest", "left_anti")
        copied = S.dedup_rows(marked.join(repeated, "_digest", "left_semi"), carry=carry)
        rows = single.select(*columns).unionByName(copied.select(*columns))
    return S.clean_values(rows).select(*columns)


def accepted_raw_rows(clean: DataFrame) -> DataFrame:
    """Stage 3: rows of files with good headers and no contract breach,
    amount rounded, in raw layout."""
    return S.to_raw_layout(clean.where(F.col(HEADER_OK) & F.col(CONTRACT_OK)))


@dataclass
class IngestResult:
    batch_id: str
    ingested_at: dt.datetime
    raw_snapshot: str
    clean_snapshot: str
    appended: int
    skipped: int = 0


def ingest(
    spark: SparkSession,
    files: DataFrame,
    rows: DataFrame,
    raw: RawTable,
    snapshot_dir: str,
    staging_dir: str,
    profile: StatementProfile = DEFAULT_PROFILE,
    strict: bool = False,
    new_only: bool = False,
    instant: dt.datetime | None = None,
    batch_id: str | None = None,
) -> IngestResult:
    """Load every listed workbook into the raw table (one new batch).

    A file is rejected whole when its headers are not ok, when any date or
    amount cell does not parse, or when any deduplicated row breaks the
    contract.  With ``new_only`` rows whose transaction key is already in
    the raw table are skipped (an opt-in way out of non-idempotent loads).
    """
    prepare(spark)
    instant = instant or utc_now()
    batch_id = batch_id or f"{utc_stamp(instant)}-{uuid.uuid4().hex[:8]}"

    raw_path = write_snapshot(
        typed_snapshot_rows(files, rows, instant, profile, strict), snapshot_dir, RAW_PREFIX, instant
    )
    typed = read_snapshot(spark, raw_path, schema=SNAPSHOT_FILE)
    clean_path = write_snapshot(cleaned_snapshot_rows(typed, repeated_digests(typed)), staging_dir, CLEAN_PREFIX, instant)
    accepted = accepted_raw_rows(read_snapshot(spark, clean_path, schema=SNAPSHOT_FILE))

    skipped = 0
    if new_only:
        candidates = accepted.count()
        appended = raw.write_batch(only_new_rows(accepted, raw.read(without=batch_id), profile), batch_id)
        skipped = candidates - appended
    else:
        appended = raw.write_batch(accepted, batch_id)
    return IngestResult(batch_id, instant, raw_path, clean_path, appended, skipped)


def only_new_rows(candidates: DataFrame, existing: DataFrame, profile: StatementProfile = DEFAULT_PROFILE) -> DataFrame:
    """Candidates whose transaction key is not in ``existing``.

    The existing table is first reduced to the keys it shares with the
    candidates (a semi join the optimiser can broadcast when the candidate
    keys are small), then candidates are anti-joined with those keys.
    The shared keys are stored first: unless they are too many to broadcast,
    the candidates stay where they are."""
    key = F.unhex(X.transaction_key(profile))
    cand = candidates.withColumn("_key", key)
    hits = existing.select(key.alias("_key")).join(cand.select("_key"), "_key", "left_semi").distinct()
    hits = broadcast_if_small(hits, "known-keys")
    return cand.join(hits, "_key", "left_anti").drop("_key")


# ---------------------------------------------------------------------------
# Refresh of the staged, classified and mart layers.
# ---------------------------------------------------------------------------

STAGED_VIEW = f"{catalog.STAGING_NAMESPACE}.stg_finance"
CLASSIFIED_VIEW = f"{catalog.INTERMEDIATE_NAMESPACE}.int_finance"


def publish_layer_views(
    spark: SparkSession, raw_paths: list[str], catalog_root: str, profile: StatementProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Register the raw table and the two layer views; return the classified
    view.  The views are SQL over the raw table, so appended raw rows show
    through them without any rebuild."""
    prepare(spark)
    catalog.register_raw_table(spark, raw_paths, catalog_root)
    catalog.publish_view(
        spark, STAGED_VIEW, f"SELECT {', '.join(X.staged_select(profile))} FROM {catalog.RAW_TABLE}", catalog_root
    )
    catalog.publish_view(
        spark,
        CLASSIFIED_VIEW,
        f"SELECT {', '.join(X.classified_select(profile))} FROM {STAGED_VIEW}",
        catalog_root,
    )
    return spark.table(CLASSIFIED_VIEW)


def build_marts(classified: DataFrame) -> dict[str, DataFrame]:
    """The seven marts as lazy DataFrames over classified rows."""
    fact = M.fct_transactions(classified)
    categories = M.dim_category(classified)
    return {
        "dim_date": M.dim_date(M.date_spine(M.booking_date_bounds(classified))),
        "dim_category": categories,
        "dim_counterparty": M.dim_counterparty(classified),
        "fct_transactions": fact,
        "fct_monthly_spending": M.fct_monthly_spending(fact),
        "fct_monthly_saving": M.fct_monthly_saving(fact),
        "fct_category_monthly_spending": M.fct_category_monthly_spending(fact, categories),
    }


def _write_together(marts: dict[str, DataFrame], mart_root: str) -> dict[str, str]:
    """Write independent marts as concurrent Spark jobs, so that small marts don't
    wait for large ones. Readers don't see them yet."""
    with ThreadPoolExecutor(max_workers=len(marts)) as pool:
        futures = {name: pool.submit(catalog.write_version, df, name, mart_root) for name, df in marts.items()}
        return {name: f.result() for name, f in futures.items()}


def publish_all_marts(
    spark: SparkSession, classified: DataFrame, mart_root: str, catalog_root: str
) -> dict[str, str]:
    """Write all seven marts, then switch the catalog to them; if one can't be
    written or switched, all keep their previous version.  The fact and the three
    dimensions go first, concurrently; the three fact-based reports read the
    new fact and category dimension from their version folders
    (column-pruned), so the classified rows are hashed once."""
    built = build_marts(classified)
    first = ("fct_transactions", "dim_category", "dim_counterparty", "dim_date")
    versions = _write_together({n: built[n] for n in first}, mart_root)
    fact = spark.read.schema(built["fct_transactions"].schema).parquet(versions["fct_transactions"])
    categories = spark.read.schema(built["dim_category"].schema).parquet(versions["dim_category"])
    reports = {
        "fct_monthly_spending": M.fct_monthly_spending(fact),
        "fct_monthly_saving": M.fct_monthly_saving(fact),
        "fct_category_monthly_spending": M.fct_category_monthly_spending(fact, categories),
    }
    versions |= _write_together(reports, mart_root)
    catalog.switch_tables(spark, versions, catalog_root)
    return versions


@dataclass
class RefreshResult:
    report: list[tuple]
    published: bool
    versions: dict[str, str] = field(default_factory=dict)


def refresh(
    spark: SparkSession,
    raw_paths: list[str],
    mart_root: str,
    catalog_root: str,
    profile: StatementProfile = DEFAULT_PROFILE,
) -> RefreshResult:
    """Stage, gate, classify, gate, publish.  A failed staged check stops
    before the classified checks; any failure keeps the previous marts."""
    classified = publish_layer_views(spark, raw_paths, catalog_root, profile)
    counts = Q.check_counts(classified, profile)
    staged_rows = Q.report_rows(counts, (Q.STAGED,), profile)
    if not all(r[3] for r in staged_rows):
        return RefreshResult(staged_rows, False)
    all_rows = Q.report_rows(counts, (Q.STAGED, Q.CLASSIFIED), profile)
    if not all(r[3] for r in all_rows):
        return RefreshResult(all_rows, False)
    versions = publish_all_marts(spark, classified, mart_root, catalog_root)
    return RefreshResult(all_rows, True, versions)


def mart_row_counts(spark: SparkSession) -> DataFrame:
    """Row count of each published mart table (read from the catalog)."""
    parts = [
        spark.table(f"{catalog.MART_NAMESPACE}.{name}").agg(
            F.lit(name).alias("mart_name"), F.count(F.lit(1)).alias("rows")
        )
        for name in M.MART_NAMES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Queries over a table directory.
# ---------------------------------------------------------------------------


def _raw_table(spark: SparkSession, run: str, history: tuple[str, ...] = ()) -> RawTable:
    return RawTable(spark, f"{run}/raw", history=history)


def _ingest_run(spark: SparkSession, base_dir: str, history: tuple[str, ...] = (), **kw):
    prepare(spark)
    run = run_folder(spark, "ingest")
    raw = _raw_table(spark, run, history)
    result = ingest(
        spark,
        export_files(spark, base_dir),
        export_rows(spark, base_dir),
        raw,
        f"{run}/snapshots",
        f"{run}/staging",
        **kw,
    )
    return raw, result


def ingest_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every listed workbook; return the rows appended by this run."""
    raw, result = _ingest_run(spark, base_dir)
    return raw.read_batch(result.batch_id)


def append_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append this run's accepted rows to the raw table whose earlier loads
    are ``ledger_raw``; return the whole table afterwards."""
    raw, _ = _ingest_run(spark, base_dir, history=(table_path(base_dir, "ledger_raw"),))
    return raw.read()


def append_new_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append only rows whose transaction key is not yet in the raw table;
    return the appended rows."""
    raw, result = _ingest_run(
        spark, base_dir, history=(table_path(base_dir, "ledger_raw"),), new_only=True
    )
    return raw.read_batch(result.batch_id)


def write_raw_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the typed rows of one run as a new snapshot and read it back."""
    prepare(spark)
    run = run_folder(spark, "snapshot")
    instant = utc_now()
    rows = typed_snapshot_rows(export_files(spark, base_dir), export_rows(spark, base_dir), instant)
    path = write_snapshot(rows, f"{run}/snapshots", RAW_PREFIX, instant)
    return read_snapshot(spark, path)


def write_clean_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the deduplicated, cleaned rows of one run as a new snapshot and
    read it back."""
    prepare(spark)
    run = run_folder(spark, "snapshot")
    instant = utc_now()
    typed = typed_snapshot_rows(export_files(spark, base_dir), export_rows(spark, base_dir), instant)
    raw_path = write_snapshot(typed, f"{run}/snapshots", RAW_PREFIX, instant)
    stored = read_snapshot(spark, raw_path, schema=SNAPSHOT_FILE)
    clean = cleaned_snapshot_rows(stored, repeated_digests(stored))
    path = write_snapshot(clean, f"{run}/staging", CLEAN_PREFIX, instant)
    return read_snapshot(spark, path)


def evolve_raw_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Old twelve-column raw batches and current rows read as one table."""
    prepare(spark)
    return raw_with_history(spark, base_dir)


def _raw_sources(base_dir: str) -> list[str]:
    return [table_path(base_dir, "ledger_raw")]


def read_raw_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the raw table in the catalog and read it back by name."""
    run = run_folder(spark, "raw-table")
    prepare(spark)
    catalog.register_raw_table(spark, _raw_sources(base_dir), f"{run}/catalog")
    return spark.table(catalog.RAW_TABLE)


def publish_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish ``staging.stg_finance`` and ``intermediate.int_finance`` over
    the raw table and read the classified rows back through the view."""
    run = run_folder(spark, "views")
    return publish_layer_views(spark, _raw_sources(base_dir), f"{run}/catalog")


def publish_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace all seven marts and report each published table's rows."""
    run = run_folder(spark, "marts")
    classified = publish_layer_views(spark, _raw_sources(base_dir), f"{run}/catalog")
    publish_all_marts(spark, classified, f"{run}/marts", f"{run}/catalog")
    return mart_row_counts(spark)


def refresh_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gated rebuild; returns the report of the checks that ran."""
    run = run_folder(spark, "refresh")
    result = refresh(spark, _raw_sources(base_dir), f"{run}/marts", f"{run}/catalog")
    return Q.report_frame(spark, result.report)


def repair_raw_table(spark: SparkSession, raw: RawTable, catalog_root: str) -> DataFrame:
    """Take repeated loads out of the raw table.  Once the repaired rows are complete, the raw
    table and ``raw.raw_transactions`` read them instead, and later loads are added to them."""
    prepare(spark)
    raw.replace(S.without_reloads(raw.read()))
    catalog.register_raw_table(spark, raw.paths, catalog_root)
    return raw.read()


def repair_reloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw table after its repeated loads were removed."""
    run = run_folder(spark, "repair")
    return repair_raw_table(spark, _raw_table(spark, run, history=tuple(_raw_sources(base_dir))), f"{run}/catalog")


def check_new_load(keys: KeyTable, staged: DataFrame, load: str) -> DataFrame:
    """The new load's repeated keys (see :meth:`KeyTable.repeated`); its own keys are stored
    afterwards, for the loads to come."""
    found = materialise(keys.repeated(staged), "repeated-keys")
    keys.remember(staged, load)
    return found


#: The first load time of what counts as the new load.
NEW_LOAD_FROM = "2024-09-01 00:00:00"


def incremental_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keys that rows loaded since ``NEW_LOAD_FROM`` repeat, found in the new rows and the
    stored keys of all others."""
    prepare(spark)
    run = run_folder(spark, "key-check")
    staged = X.stage_transactions(ledger_raw(spark, base_dir))
    new = F.coalesce(F.col("ingested_at") >= F.lit(NEW_LOAD_FROM).cast("timestamp"), F.lit(False))
    keys = KeyTable(spark, f"{run}/keys", f"{run}/catalog")
    keys.remember(staged.where(~new), "history")
    return check_new_load(keys, staged.where(new), "new")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the same tables.
# ---------------------------------------------------------------------------

# Old and current raw rows as one fourteen-column table.
RAW_WITH_HISTORY_SQL = """
SELECT transactions_date, booking_date, transaction_type, direction, counterparty_name,
       counterparty_account_id, spending_category, description, account_name, account_number,
       amount, currency, _source_file, _ingested_at
FROM ledger_raw
UNION ALL
SELECT transactions_date, booking_date, transaction_type, direction, counterparty_name,
       counterparty_account_id, spending_category, description, account_name, account_number,
       amount, currency, NULL, NULL
FROM ledger_raw_v1
"""

# Quality report of a refresh over the raw table: nine rows when a staged
# check fails, else eighteen.
REFRESH_REPORT_SQL = gated_report_sql(QUALITY_REPORT_SQL)

# Row count of each of the seven marts built from the raw table.
MART_ROW_COUNTS_SQL = LAYERS_CTE_SQL + """
, bounds AS (SELECT min(booking_date) AS lo, max(booking_date) AS hi FROM classified),
counts AS (
  SELECT 'dim_date' AS mart_name,
         (SELECT CASE WHEN lo IS NULL THEN 0 ELSE hi - lo + 1 END FROM bounds) AS rows
  UNION ALL SELECT 'dim_category', (SELECT count(*) FROM categories)
  UNION ALL SELECT 'dim_counterparty', (SELECT count(DISTINCT final_counterparty_name) FROM classified)
  UNION ALL SELECT 'fct_transactions', (SELECT count(*) FROM fact)
  UNION ALL SELECT 'fct_monthly_spending',
    (SELECT count(*) FROM (SELECT DISTINCT year(booking_date), month(booking_date) FROM fact WHERE is_expense))
  UNION ALL SELECT 'fct_monthly_saving',
    (SELECT count(*) FROM (SELECT DISTINCT year(booking_date), month(booking_date) FROM fact))
  UNION ALL SELECT 'fct_category_monthly_spending',
    (SELECT count(*) FROM (SELECT DISTINCT year(booking_date), month(booking_date), category_id
                           FROM fact WHERE is_expense))
)
SELECT mart_name, CAST(rows AS BIGINT) AS rows FROM counts
"""

# One row for each transaction, the earliest loaded; a NULL load time is the earliest.
ROWS_WITHOUT_RELOADS_SQL = """
SELECT * EXCLUDE (place) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transactions_date, booking_date, transaction_type, direction, counterparty_name,
                 counterparty_account_id, spending_category, description, account_name, account_number,
                 amount, currency
    ORDER BY _ingested_at NULLS FIRST, _source_file NULLS FIRST) AS place
  FROM ledger_raw)
WHERE place = 1
"""

# Keys of new rows that new and stored rows together have more than once.
REPEATED_NEW_KEYS_SQL = LAYERS_CTE_SQL + """
SELECT transaction_id, new_rows, rows - new_rows AS stored_rows
FROM (SELECT transaction_id, count(*) AS rows, count(*) FILTER (ingested_at >= TIMESTAMP '2024-09-01 00:00:00') AS new_rows
      FROM staged GROUP BY transaction_id)
WHERE new_rows >= 1 AND rows >= 2
"""
