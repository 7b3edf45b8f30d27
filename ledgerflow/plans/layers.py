"""Staged and classified transactions, the fact, the dimensions and the
monthly reports, computed from the raw transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import marts as M
from ledgerflow.operators import transactions as X
from ledgerflow.session import prepare
from ledgerflow.sources.tables import broadcast_if_small, ledger_raw


def staged(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return X.stage_transactions(ledger_raw(spark, base_dir))


def classified(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.classify_transactions(staged(spark, base_dir))


def fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.fct_transactions(classified(spark, base_dir))


def stage_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw row standardised, with its transaction key."""
    return staged(spark, base_dir)


def classify_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staged row labelled income, expense or savings transfer."""
    return classified(spark, base_dir)


def fct_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return fact(spark, base_dir)


def dim_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.dim_category(classified(spark, base_dir))


def dim_counterparty(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.dim_counterparty(classified(spark, base_dir))


def booking_date_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.booking_date_bounds(classified(spark, base_dir))


def date_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.date_spine(M.booking_date_bounds(classified(spark, base_dir)))


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.dim_date(date_spine(spark, base_dir))


def fct_monthly_spending(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.fct_monthly_spending(fact(spark, base_dir))


def fct_monthly_saving(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much was earned, spent and saved in each booking month."""
    return M.fct_monthly_saving(fact(spark, base_dir))


def fct_category_monthly_spending(spark: SparkSession, base_dir: str) -> DataFrame:
    c = classified(spark, base_dir)
    return M.fct_category_monthly_spending(M.fct_transactions(c), M.dim_category(c))


def dashboard_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transaction with its calendar attributes, category and counterparty name."""
    return M.dashboard_rows(classified(spark, base_dir))


def scan_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw table read by name through the catalog."""
    from ledgerflow.plans.jobs import read_raw_by_name

    return read_raw_by_name(spark, base_dir)


def surrogate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three hash keys of every classified row."""
    return fact(spark, base_dir).select("transaction_id", "category_id", "counterparty_id")


def filter_present(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows kept by each presence filter the dimensions use."""
    return M.presence_counts(
        classified(spark, base_dir), ("final_category", "final_counterparty_name", "counterparty_account_id")
    )


def default_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transaction's reporting labels: its category, or the default
    category when it has none, and its counterparty name."""
    return classified(spark, base_dir).select(
        "transaction_id", "spending_category", "final_category", "counterparty_name", "final_counterparty_name"
    )


def flag_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transaction's outflow and inflow flags; a direction other than
    OUT or IN, NULL included, sets neither."""
    return classified(spark, base_dir).select("transaction_id", "direction", "is_outflow", "is_inflow")


def filter_expenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The expense rows of the fact table."""
    return M.expenses(fact(spark, base_dir))


# The category dimension is broadcast to the fact rows up to this many
# categories (a name, a key and three small values each).


def join_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fact row with its category name.  The dimension is built once,
    written to the shared working folder, and broadcast when its measured
    size allows, so the fact rows are not shuffled."""
    c = classified(spark, base_dir)
    categories = broadcast_if_small(M.dim_category(c), "dim-category")
    return M.join_category(M.fct_transactions(c), categories)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the same tables, registered as views
# under their table names.  Tests compare each query above with it.
# ---------------------------------------------------------------------------

# Staged and classified rows, the fact and the category dimension as common
# table expressions over a raw relation named by ``source``.
_LAYERS_CTES = """
staged AS (
  SELECT
    md5(concat_ws('-',
      coalesce(
        strftime(timezone('UTC', transactions_date), '%Y-%m-%d %H:%M:%S')
        || CASE WHEN ((epoch_us(transactions_date) % 1000000) + 1000000) % 1000000 <> 0
                THEN '.' || rtrim(lpad(CAST(((epoch_us(transactions_date) % 1000000) + 1000000)
                                             % 1000000 AS VARCHAR), 6, '0'), '0')
                ELSE '' END
        || '+00', '_dbt_utils_surrogate_key_null_'),
      coalesce(CAST(amount AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
      coalesce(counterparty_account_id, '_dbt_utils_surrogate_key_null_'))) AS transaction_id,
    CAST(timezone('UTC', transactions_date) AS DATE) AS transaction_date,
    CAST(booking_date AS DATE) AS booking_date,
    transaction_type,
    upper(direction) AS direction,
    trim(counterparty_name, ' ') AS counterparty_name,
    counterparty_account_id,
    spending_category,
    trim(description, ' ') AS description,
    account_name,
    account_number,
    CAST(amount AS INTEGER) AS amount,
    upper(currency) AS currency,
    _source_file AS source_file,
    timezone('UTC', _ingested_at) AS ingested_at
  FROM {source}
),
classified AS (
  SELECT
    transaction_id, transaction_date, booking_date, transaction_type, direction,
    counterparty_name, counterparty_name AS final_counterparty_name,
    counterparty_account_id, spending_category,
    coalesce(spending_category, 'Nem kategorizált') AS final_category,
    description, account_name, account_number, amount, currency, source_file, ingested_at,
    direction IS NOT DISTINCT FROM 'OUT' AS is_outflow,
    direction IS NOT DISTINCT FROM 'IN' AS is_inflow,
    (direction IS NOT DISTINCT FROM 'OUT') AND NOT coalesce(strpos(description, 'persely') > 0, false) AS is_expense,
    (direction IS NOT DISTINCT FROM 'IN') AND NOT coalesce(strpos(description, 'persely') > 0, false) AS is_income,
    coalesce(strpos(description, 'persely') > 0, false) AS is_transfer
  FROM staged
),
fact AS (
  SELECT
    transaction_id, booking_date, transaction_date,
    md5(coalesce(final_category, '_dbt_utils_surrogate_key_null_')) AS category_id,
    md5(coalesce(final_counterparty_name, '_dbt_utils_surrogate_key_null_')) AS counterparty_id,
    amount, currency, direction, transaction_type,
    is_outflow, is_inflow, is_expense, is_income, is_transfer
  FROM classified
),
categories AS (
  SELECT md5(final_category) AS category_id, final_category AS category_name,
         CAST(count(*) AS BIGINT) AS transaction_count,
         min(booking_date) AS first_seen_date, max(booking_date) AS last_seen_date
  FROM classified GROUP BY final_category
)
"""


def layers_ctes(source: str) -> str:
    """The layer expressions (without the leading WITH) over ``source``."""
    return _LAYERS_CTES.replace("{source}", source)


LAYERS_CTE_SQL = "\nWITH " + layers_ctes("ledger_raw") + "\n"

STAGED_ROWS_SQL = LAYERS_CTE_SQL + "SELECT * FROM staged"

CLASSIFIED_ROWS_SQL = LAYERS_CTE_SQL + "SELECT * FROM classified"

FACT_ROWS_SQL = LAYERS_CTE_SQL + "SELECT * FROM fact"

CATEGORY_DIMENSION_SQL = LAYERS_CTE_SQL + "SELECT * FROM categories"

COUNTERPARTY_DIMENSION_SQL = LAYERS_CTE_SQL + """
SELECT md5(final_counterparty_name) AS counterparty_id,
       final_counterparty_name AS counterparty_name,
       min(booking_date) AS first_seen_date, max(booking_date) AS last_seen_date
FROM classified WHERE final_counterparty_name IS NOT NULL
GROUP BY final_counterparty_name
"""

BOOKING_BOUNDS_SQL = LAYERS_CTE_SQL + """
SELECT min(booking_date) AS first_booking_date, max(booking_date) AS last_booking_date
FROM classified
"""

DATE_SPINE_SQL = LAYERS_CTE_SQL + """
SELECT CAST(d AS DATE) AS date_day
FROM (SELECT min(booking_date) AS lo, max(booking_date) AS hi FROM classified) b,
     unnest(generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)
"""

CALENDAR_DIMENSION_SQL = """
WITH spine AS (""" + DATE_SPINE_SQL + """)
SELECT date_day,
       CAST(year(date_day) AS INTEGER) AS year,
       CAST(quarter(date_day) AS INTEGER) AS quarter,
       CAST(month(date_day) AS INTEGER) AS month,
       CAST(weekofyear(date_day) AS INTEGER) AS week,
       CAST(day(date_day) AS INTEGER) AS day_of_month,
       CAST(dayofweek(date_day) AS INTEGER) AS day_of_week,
       dayofweek(date_day) IN (0, 6) AS is_weekend,
       CAST(date_trunc('month', date_day) AS DATE) AS month_start_date,
       CAST(date_trunc('week', date_day) AS DATE) AS week_start_date,
       strftime(date_day, '%Y-%m') AS year_month
FROM spine
"""

_BOOKING_MONTH_SQL = """
  CAST(year(booking_date) AS INTEGER) AS spent_year,
  CAST(month(booking_date) AS INTEGER) AS spent_month,
  strftime(booking_date, '%Y-%m') AS year_month"""

MONTHLY_SPENDING_SQL = LAYERS_CTE_SQL + "SELECT" + _BOOKING_MONTH_SQL + """,
  CAST(sum(amount) AS BIGINT) AS total_spent
FROM fact WHERE is_expense GROUP BY ALL
"""

MONTHLY_SAVING_SELECT = "SELECT" + _BOOKING_MONTH_SQL + """,
  CAST(sum(CASE WHEN is_expense THEN amount ELSE 0 END) AS BIGINT) AS total_spent,
  CAST(sum(CASE WHEN is_income THEN amount ELSE 0 END) AS BIGINT) AS total_income,
  CAST(sum(CASE WHEN is_income THEN amount ELSE 0 END)
       - sum(CASE WHEN is_expense THEN amount ELSE 0 END) AS BIGINT) AS total_saving
FROM fact GROUP BY ALL
"""

MONTHLY_SAVING_SQL = LAYERS_CTE_SQL + MONTHLY_SAVING_SELECT

CATEGORY_MONTHLY_SPENDING_SQL = LAYERS_CTE_SQL + "SELECT" + _BOOKING_MONTH_SQL + """,
  c.category_name, CAST(sum(f.amount) AS BIGINT) AS total_spent
FROM fact f LEFT JOIN categories c USING (category_id)
WHERE f.is_expense GROUP BY ALL
"""

CATEGORY_JOIN_SQL = LAYERS_CTE_SQL + """
SELECT f.transaction_id, f.booking_date, f.category_id, c.category_name, f.amount, f.is_expense
FROM fact f LEFT JOIN categories c USING (category_id)
"""

# The fact joined with its three dimensions.
DASHBOARD_ROWS_SQL = LAYERS_CTE_SQL + ", calendar AS (" + CALENDAR_DIMENSION_SQL + """),
counterparties AS (SELECT DISTINCT counterparty_id, final_counterparty_name AS counterparty_name FROM (
  SELECT f.counterparty_id, c.final_counterparty_name FROM fact f POSITIONAL JOIN classified c)
  WHERE final_counterparty_name IS NOT NULL)
SELECT f.transaction_id, f.booking_date, d.year, d.quarter, d.month, d.week, d.day_of_week, d.is_weekend,
       d.year_month, c.category_name, p.counterparty_name, f.transaction_type, f.direction, f.amount,
       f.currency, f.is_expense, f.is_income, f.is_transfer
FROM fact f
LEFT JOIN calendar d ON d.date_day = f.booking_date
LEFT JOIN categories c USING (category_id)
LEFT JOIN counterparties p USING (counterparty_id)
"""

RAW_ROWS_SQL = "SELECT * FROM ledger_raw"

HASH_KEYS_SQL = LAYERS_CTE_SQL + "SELECT transaction_id, category_id, counterparty_id FROM fact"

PRESENCE_COUNTS_SQL = LAYERS_CTE_SQL + """
SELECT 'final_category' AS column_name, CAST(count(final_category) AS BIGINT) AS rows FROM classified
UNION ALL SELECT 'final_counterparty_name', CAST(count(final_counterparty_name) AS BIGINT) FROM classified
UNION ALL SELECT 'counterparty_account_id', CAST(count(counterparty_account_id) AS BIGINT) FROM classified
"""

EXPENSE_ROWS_SQL = LAYERS_CTE_SQL + "SELECT * FROM fact WHERE is_expense"

DEFAULT_LABELS_SQL = LAYERS_CTE_SQL + """
SELECT transaction_id, spending_category, final_category, counterparty_name, final_counterparty_name
FROM classified
"""

DIRECTION_FLAGS_SQL = LAYERS_CTE_SQL + """
SELECT transaction_id, direction, is_outflow, is_inflow FROM classified
"""
