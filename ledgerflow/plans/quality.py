"""The data-quality gates as queries over the raw transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import quality as Q
from ledgerflow.plans.layers import LAYERS_CTE_SQL, classified, staged
from ledgerflow.session import prepare
from ledgerflow.sources.tables import ledger_raw


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.null_counts(staged(spark, base_dir), classified(spark, base_dir))


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.duplicate_keys(staged(spark, base_dir))


def check_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.accepted_value_violations(classified(spark, base_dir))


def check_expression(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.expression_counts(staged(spark, base_dir))


def check_has_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.flag_violations(classified(spark, base_dir), "int_has_direction")


def check_one_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.flag_violations(classified(spark, base_dir), "int_one_direction")


def check_transfer_exclusive(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.flag_violations(classified(spark, base_dir), "int_transfer_exclusive")


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All eighteen gate checks over staged and classified transactions."""
    return Q.quality_report(classified(spark, base_dir))


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and per-column type and non-NULL count of the raw table."""
    prepare(spark)
    return Q.profile_columns(ledger_raw(spark, base_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the same tables.
# ---------------------------------------------------------------------------

NULL_COUNTS_SQL = LAYERS_CTE_SQL + """
SELECT 'staged' AS layer, c.column_name, CAST(c.failures AS BIGINT) AS failures
FROM (SELECT unnest([
  {'column_name': 'transaction_id', 'failures': count(*) FILTER (WHERE transaction_id IS NULL)},
  {'column_name': 'amount', 'failures': count(*) FILTER (WHERE amount IS NULL)},
  {'column_name': 'transaction_date', 'failures': count(*) FILTER (WHERE transaction_date IS NULL)},
  {'column_name': 'direction', 'failures': count(*) FILTER (WHERE direction IS NULL)},
  {'column_name': 'currency', 'failures': count(*) FILTER (WHERE currency IS NULL)}]) AS c
  FROM staged)
UNION ALL
SELECT 'classified', c.column_name, CAST(c.failures AS BIGINT)
FROM (SELECT unnest([
  {'column_name': 'transaction_id', 'failures': count(*) FILTER (WHERE transaction_id IS NULL)},
  {'column_name': 'transaction_date', 'failures': count(*) FILTER (WHERE transaction_date IS NULL)},
  {'column_name': 'amount', 'failures': count(*) FILTER (WHERE amount IS NULL)},
  {'column_name': 'direction', 'failures': count(*) FILTER (WHERE direction IS NULL)}]) AS c
  FROM classified)
"""

DUPLICATE_KEYS_SQL = LAYERS_CTE_SQL + """
SELECT transaction_id, CAST(count(*) AS BIGINT) AS rows
FROM staged WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1
"""

UNACCEPTED_DIRECTIONS_SQL = LAYERS_CTE_SQL + """
SELECT direction, CAST(count(*) AS BIGINT) AS rows
FROM classified WHERE direction IS NOT NULL AND direction NOT IN ('IN', 'OUT')
GROUP BY direction
"""

EXPRESSION_COUNTS_SQL = LAYERS_CTE_SQL + """
SELECT 'amount_positive' AS check_name, CAST(count(*) FILTER (WHERE amount <= 0) AS BIGINT) AS failures FROM staged
UNION ALL
SELECT 'direction_in_out', CAST(count(*) FILTER (WHERE direction NOT IN ('IN', 'OUT')) AS BIGINT) FROM staged
UNION ALL
SELECT 'currency_huf', CAST(count(*) FILTER (WHERE currency <> 'HUF') AS BIGINT) FROM staged
"""

_FLAG_SELECT = """
SELECT transaction_id, direction, is_outflow, is_inflow, is_expense, is_income, is_transfer
FROM classified WHERE """

NO_DIRECTION_SQL = LAYERS_CTE_SQL + _FLAG_SELECT + "NOT is_inflow AND NOT is_outflow"

BOTH_DIRECTIONS_SQL = LAYERS_CTE_SQL + _FLAG_SELECT + "is_inflow AND is_outflow"

TRANSFER_OVERLAP_SQL = LAYERS_CTE_SQL + _FLAG_SELECT + "is_transfer AND (is_expense OR is_income)"

# The eighteen checks after the layer expressions (appended to a WITH chain
# that defines ``staged`` and ``classified``).
QUALITY_REPORT_TAIL = """
, dup AS (SELECT count(*) AS n FROM (
    SELECT transaction_id FROM staged WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id HAVING count(*) > 1)),
s AS (SELECT
    count(*) FILTER (WHERE transaction_id IS NULL) AS stg_not_null_transaction_id,
    count(*) FILTER (WHERE amount IS NULL) AS stg_not_null_amount,
    count(*) FILTER (WHERE amount <= 0) AS stg_amount_positive,
    count(*) FILTER (WHERE transaction_date IS NULL) AS stg_not_null_transaction_date,
    count(*) FILTER (WHERE direction IS NULL) AS stg_not_null_direction,
    count(*) FILTER (WHERE direction NOT IN ('IN', 'OUT')) AS stg_direction_in_out,
    count(*) FILTER (WHERE currency IS NULL) AS stg_not_null_currency,
    count(*) FILTER (WHERE currency <> 'HUF') AS stg_currency_huf
  FROM staged),
c AS (SELECT
    count(*) FILTER (WHERE transaction_id IS NULL) AS int_not_null_transaction_id,
    count(*) FILTER (WHERE transaction_date IS NULL) AS int_not_null_transaction_date,
    count(*) FILTER (WHERE amount IS NULL) AS int_not_null_amount,
    count(*) FILTER (WHERE direction IS NULL) AS int_not_null_direction,
    count(DISTINCT CASE WHEN direction NOT IN ('IN', 'OUT') THEN direction END) AS int_accepted_direction,
    count(*) FILTER (WHERE NOT is_inflow AND NOT is_outflow) AS int_has_direction,
    count(*) FILTER (WHERE is_inflow AND is_outflow) AS int_one_direction,
    count(*) FILTER (WHERE is_transfer AND (is_expense OR is_income)) AS int_transfer_exclusive
  FROM classified),
u AS (
  SELECT 'staged' AS layer, 'stg_unique_transaction_id' AS check_name, (SELECT n FROM dup) AS failures
  UNION ALL SELECT 'classified', 'int_unique_transaction_id', (SELECT n FROM dup)
  UNION ALL SELECT 'staged', k, v FROM (UNPIVOT s ON COLUMNS(*) INTO NAME k VALUE v)
  UNION ALL SELECT 'classified', k, v FROM (UNPIVOT c ON COLUMNS(*) INTO NAME k VALUE v)
)
SELECT layer, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM u
"""

QUALITY_REPORT_SQL = LAYERS_CTE_SQL + QUALITY_REPORT_TAIL


def gated_report_sql(report_sql: str) -> str:
    """Only the staged checks when one of them failed (the refresh stops
    there), otherwise all eighteen."""
    return f"""
WITH q AS ({report_sql})
SELECT * FROM q
WHERE layer = 'staged' OR NOT EXISTS (SELECT 1 FROM q WHERE layer = 'staged' AND NOT passed)
"""


COLUMN_PROFILE_SQL = """
WITH n AS (SELECT count(*) AS rows FROM ledger_raw)
SELECT t.p.column_name AS column_name, t.p.data_type AS data_type,
       CAST(t.p.non_null AS BIGINT) AS non_null, CAST(n.rows AS BIGINT) AS rows
FROM (SELECT unnest([
  {'column_name': 'transactions_date', 'data_type': 'timestamp', 'non_null': count(transactions_date)},
  {'column_name': 'booking_date', 'data_type': 'date', 'non_null': count(booking_date)},
  {'column_name': 'transaction_type', 'data_type': 'string', 'non_null': count(transaction_type)},
  {'column_name': 'direction', 'data_type': 'string', 'non_null': count(direction)},
  {'column_name': 'counterparty_name', 'data_type': 'string', 'non_null': count(counterparty_name)},
  {'column_name': 'counterparty_account_id', 'data_type': 'string', 'non_null': count(counterparty_account_id)},
  {'column_name': 'spending_category', 'data_type': 'string', 'non_null': count(spending_category)},
  {'column_name': 'description', 'data_type': 'string', 'non_null': count(description)},
  {'column_name': 'account_name', 'data_type': 'string', 'non_null': count(account_name)},
  {'column_name': 'account_number', 'data_type': 'string', 'non_null': count(account_number)},
  {'column_name': 'amount', 'data_type': 'decimal(38,0)', 'non_null': count(amount)},
  {'column_name': 'currency', 'data_type': 'string', 'non_null': count(currency)},
  {'column_name': '_source_file', 'data_type': 'string', 'non_null': count(_source_file)},
  {'column_name': '_ingested_at', 'data_type': 'timestamp', 'non_null': count(_ingested_at)}
]) AS p FROM ledger_raw) t, n
"""
