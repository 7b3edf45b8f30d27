"""Reports over the raw transaction table: spending by counterparty and
weekday, savings flows, booking delays, per-account views, patterns,
approximate summaries and learned suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.text import UNICODE_WHITE_SPACE
from ledgerflow.operators import habits as H
from ledgerflow.operators import marts as M
from ledgerflow.operators import models as ML
from ledgerflow.operators import patterns as P
from ledgerflow.operators import reports as R
from ledgerflow.operators import sketches as SK
from ledgerflow.operators import statements as S
from ledgerflow.operators import transactions as X
from ledgerflow.plans.jobs import ROWS_WITHOUT_RELOADS_SQL
from ledgerflow.plans.layers import LAYERS_CTE_SQL, MONTHLY_SAVING_SQL, classified, layers_ctes, staged
from ledgerflow.session import prepare
from ledgerflow.sources.tables import ledger_raw, materialise


def counterparty_monthly_spending(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.counterparty_monthly_spending(classified(spark, base_dir))


def top_counterparties_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.top_counterparties_monthly(R.counterparty_monthly_spending(classified(spark, base_dir)))


def statement_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months in which an account has no loaded transactions."""
    prepare(spark)
    return R.statement_coverage(ledger_raw(spark, base_dir))


def weekday_spending(spark: SparkSession, base_dir: str) -> DataFrame:
    c = classified(spark, base_dir)
    calendar = M.dim_date(M.date_spine(M.booking_date_bounds(c)))
    return R.weekday_spending(M.fct_transactions(c), calendar)


def cumulative_saving(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.cumulative_saving(M.fct_monthly_saving(M.fct_transactions(classified(spark, base_dir))))


def transfer_flows_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.transfer_flows_monthly(classified(spark, base_dir))


def late_booking_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.late_booking_report(classified(spark, base_dir))


def currency_mix_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.currency_mix_report(staged(spark, base_dir))


def monthly_saving_by_account(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.monthly_saving_by_account(classified(spark, base_dir))


def account_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.account_activity_summary(classified(spark, base_dir))


def category_share_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    c = classified(spark, base_dir)
    fact = M.fct_transactions(c)
    return R.category_share_monthly(
        M.fct_category_monthly_spending(fact, M.dim_category(c)), M.fct_monthly_spending(fact)
    )


def reload_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.reload_report(staged(spark, base_dir))


def recurring_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.recurring_payments(classified(spark, base_dir))


def amount_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.amount_anomalies(classified(spark, base_dir))


def counterparty_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.counterparty_clusters(classified(spark, base_dir))


def name_variant_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.name_variant_report(classified(spark, base_dir))


def approx_distinct_counterparties(spark: SparkSession, base_dir: str) -> DataFrame:
    return SK.approx_distinct_counterparties(classified(spark, base_dir))


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    c = classified(spark, base_dir)
    return SK.approx_amount_quantiles(M.fct_transactions(c), M.dim_category(c))


def approx_top_counterparties(spark: SparkSession, base_dir: str) -> DataFrame:
    return SK.top_counterparties(classified(spark, base_dir))


def category_training_rows(c: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(training rows, held-out rows, rows to label) of classified data."""
    labelled = c.where(F.col("spending_category").isNotNull()).withColumn("label", F.col("spending_category"))
    train = labelled.where(~ML.holdout_mask(F.col("transaction_id")))
    held_out = labelled.where(ML.holdout_mask(F.col("transaction_id")))
    unlabelled = c.where(F.col("spending_category").isNull() & ~F.col("is_transfer"))
    return train, held_out, unlabelled


def predict_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """A suggested category for every uncategorised, non-transfer row."""
    train, _, unlabelled = category_training_rows(classified(spark, base_dir))
    model = ML.fit_category_model(train)
    return ML.predict_category(model, unlabelled).select("transaction_id", "predicted_category")


def forecast_monthly_spending(spark: SparkSession, base_dir: str) -> DataFrame:
    return ML.forecast_monthly_spending(classified(spark, base_dir))


def rolling_spending(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spending of each account over the last 30 days, for every day on which it spent something."""
    return H.rolling_spending(classified(spark, base_dir))


def spending_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spending subtotals by year, month and category in one pass."""
    return H.spending_cube(classified(spark, base_dir))


def payment_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments that return weekly, monthly, quarterly or yearly, and when each is due next."""
    return H.payment_cycles(classified(spark, base_dir))


def _each_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classified rows of the raw table without repeated loads, with their ``transactions_date``."""
    prepare(spark)
    staged_once = S.without_reloads(ledger_raw(spark, base_dir)).selectExpr(*X.staged_select(), "transactions_date")
    return staged_once.selectExpr(*X.classified_select(), "transactions_date")


def spending_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each account's monthly spending changed for good."""
    return H.spending_level_shifts(_each_once(spark, base_dir))


def spending_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each month's reported spending changed as late statements were loaded."""
    return H.spending_restatements(_each_once(spark, base_dir))


def refund_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each refund with the earlier expense it pays back."""
    return H.refund_matches(_each_once(spark, base_dir))


def merge_counterparties(spark: SparkSession, base_dir: str) -> DataFrame:
    """All spellings of each counterparty under one name, with its rows and spending."""
    c = classified(spark, base_dir)
    return H.merged_counterparties(c, materialise(H.counterparty_mapping(c), "counterparty-mapping"))


def similar_counterparties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counterparty names that differ by a single typing error."""
    return H.similar_counterparties(classified(spark, base_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the same tables.
# ---------------------------------------------------------------------------

COUNTERPARTY_MONTHLY_SQL = LAYERS_CTE_SQL + """
SELECT strftime(booking_date, '%Y-%m') AS year_month, final_counterparty_name AS counterparty_name,
       CAST(sum(amount) AS BIGINT) AS total_spent, CAST(count(*) AS BIGINT) AS rows
FROM classified WHERE is_expense GROUP BY ALL
"""

TOP_COUNTERPARTIES_SQL = LAYERS_CTE_SQL + """
, m AS (
  SELECT strftime(booking_date, '%Y-%m') AS year_month, final_counterparty_name AS counterparty_name,
         CAST(sum(amount) AS BIGINT) AS total_spent
  FROM classified WHERE is_expense AND booking_date IS NOT NULL AND final_counterparty_name IS NOT NULL
  GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY year_month
                               ORDER BY total_spent DESC, counterparty_name COLLATE "binary" ASC) AS rk
  FROM m)
SELECT year_month, CAST(rk AS INTEGER) AS rank, counterparty_name, total_spent FROM r WHERE rk <= 5
"""

WEEKDAY_SPENDING_SQL = LAYERS_CTE_SQL + """
SELECT CAST(dayofweek(booking_date) AS INTEGER) AS day_of_week,
       dayofweek(booking_date) IN (0, 6) AS is_weekend,
       CAST(count(*) AS BIGINT) AS rows, CAST(sum(amount) AS BIGINT) AS total_spent
FROM fact WHERE is_expense AND booking_date IS NOT NULL GROUP BY ALL
"""

CUMULATIVE_SAVING_SQL = """
WITH s AS (""" + MONTHLY_SAVING_SQL + """)
SELECT year_month, total_saving,
       CAST(sum(total_saving) OVER (ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS cumulative_saving
FROM s WHERE year_month IS NOT NULL
"""

TRANSFER_FLOWS_SQL = LAYERS_CTE_SQL + """
SELECT strftime(booking_date, '%Y-%m') AS year_month,
       CAST(sum(CASE WHEN direction = 'OUT' THEN amount ELSE 0 END) AS BIGINT) AS to_savings,
       CAST(sum(CASE WHEN direction = 'IN' THEN amount ELSE 0 END) AS BIGINT) AS from_savings,
       CAST(sum(CASE WHEN direction = 'OUT' THEN amount ELSE 0 END)
            - sum(CASE WHEN direction = 'IN' THEN amount ELSE 0 END) AS BIGINT) AS net_to_savings,
       CAST(count(*) AS BIGINT) AS rows
FROM classified WHERE is_transfer GROUP BY ALL
"""

LATE_BOOKING_SQL = LAYERS_CTE_SQL + """
SELECT strftime(transaction_date, '%Y-%m') AS year_month,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE year(booking_date) * 12 + month(booking_date)
                                   > year(transaction_date) * 12 + month(transaction_date)) AS BIGINT) AS booked_later,
       CAST(count(*) FILTER (WHERE booking_date IS NULL) AS BIGINT) AS booking_null,
       CAST(max(booking_date - transaction_date) AS INTEGER) AS max_lag_days
FROM classified GROUP BY ALL
"""

CURRENCY_MIX_SQL = LAYERS_CTE_SQL + """
SELECT account_number, currency, CAST(count(*) AS BIGINT) AS rows, CAST(sum(amount) AS BIGINT) AS total_amount
FROM staged GROUP BY ALL
"""

SAVING_BY_ACCOUNT_SQL = LAYERS_CTE_SQL + """
SELECT account_number, strftime(booking_date, '%Y-%m') AS year_month,
       CAST(sum(CASE WHEN is_expense THEN amount ELSE 0 END) AS BIGINT) AS total_spent,
       CAST(sum(CASE WHEN is_income THEN amount ELSE 0 END) AS BIGINT) AS total_income,
       CAST(sum(CASE WHEN is_income THEN amount ELSE 0 END)
            - sum(CASE WHEN is_expense THEN amount ELSE 0 END) AS BIGINT) AS total_saving
FROM classified GROUP BY ALL
"""

ACCOUNT_SUMMARY_SQL = LAYERS_CTE_SQL + """
SELECT account_number, CAST(count(*) AS BIGINT) AS rows,
       min(transaction_date) AS first_transaction_date, max(transaction_date) AS last_transaction_date,
       CAST(count(DISTINCT final_counterparty_name) AS BIGINT) AS counterparties,
       CAST(sum(CASE WHEN is_expense THEN amount ELSE 0 END) AS BIGINT) AS total_spent,
       CAST(sum(CASE WHEN is_income THEN amount ELSE 0 END) AS BIGINT) AS total_income,
       CAST(count(*) FILTER (WHERE is_transfer) AS BIGINT) AS transfers
FROM classified GROUP BY account_number
"""

CATEGORY_SHARE_SQL = LAYERS_CTE_SQL + """
, cm AS (
  SELECT strftime(f.booking_date, '%Y-%m') AS year_month, c.category_name, CAST(sum(f.amount) AS BIGINT) AS total_spent
  FROM fact f LEFT JOIN categories c USING (category_id)
  WHERE f.is_expense AND f.booking_date IS NOT NULL GROUP BY ALL),
mt AS (SELECT year_month, sum(total_spent) AS t FROM cm GROUP BY year_month)
SELECT cm.year_month, cm.category_name, cm.total_spent,
       CASE WHEN mt.t <> 0 THEN CAST(cm.total_spent AS DOUBLE) / mt.t END AS share
FROM cm JOIN mt USING (year_month)
"""

RELOADED_KEYS_SQL = LAYERS_CTE_SQL + """
SELECT transaction_id, CAST(count(*) AS BIGINT) AS rows,
       coalesce(list_sort(list_distinct(list(source_file) FILTER (WHERE source_file IS NOT NULL))), []) AS source_files,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM staged WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1
"""

RECURRING_PAYMENTS_SQL = LAYERS_CTE_SQL + """
, e AS (
  SELECT account_number, final_counterparty_name AS counterparty_name,
         year(booking_date) * 12 + month(booking_date) - 1 AS m, amount
  FROM classified
  WHERE is_expense AND booking_date IS NOT NULL AND final_counterparty_name IS NOT NULL),
pm AS (SELECT DISTINCT account_number, counterparty_name, m FROM e),
runs AS (
  SELECT account_number, counterparty_name, m,
         m - row_number() OVER (PARTITION BY account_number, counterparty_name ORDER BY m) AS grp
  FROM pm),
streaks AS (
  SELECT account_number, counterparty_name, count(*) AS len, max(m) AS end_m
  FROM runs GROUP BY account_number, counterparty_name, grp),
best AS (
  SELECT account_number, counterparty_name, max(len) AS longest,
         arg_max(end_m, len * 100000 + end_m) AS end_m, sum(len) AS months_active
  FROM streaks GROUP BY account_number, counterparty_name),
amounts AS (SELECT account_number, counterparty_name, avg(amount) AS avg_amount FROM e GROUP BY ALL)
SELECT b.account_number, b.counterparty_name, CAST(b.longest AS INTEGER) AS longest_streak,
       printf('%04d-%02d', CAST(floor(b.end_m / 12) AS INTEGER), CAST(b.end_m % 12 + 1 AS INTEGER)) AS streak_end,
       CAST(b.months_active AS INTEGER) AS months_active, CAST(a.avg_amount AS DOUBLE) AS avg_amount
FROM best b JOIN amounts a USING (account_number, counterparty_name)
WHERE b.longest >= 3
"""

AMOUNT_ANOMALIES_SQL = LAYERS_CTE_SQL + """
, e AS (SELECT * FROM classified WHERE is_expense AND final_counterparty_name IS NOT NULL),
s AS (
  SELECT account_number, final_counterparty_name, CAST(median(amount) AS DOUBLE) AS median_amount
  FROM e GROUP BY ALL HAVING count(*) >= 5)
SELECT e.account_number, e.final_counterparty_name AS counterparty_name, e.transaction_id,
       e.booking_date, e.amount, s.median_amount
FROM e JOIN s USING (account_number, final_counterparty_name)
WHERE e.amount > s.median_amount * 10
"""

HEAVY_HITTERS_SQL = LAYERS_CTE_SQL + """
, e AS (SELECT final_counterparty_name AS counterparty_name FROM classified
        WHERE is_expense AND final_counterparty_name IS NOT NULL)
SELECT counterparty_name, CAST(count(*) AS BIGINT) AS rows FROM e
GROUP BY counterparty_name HAVING count(*) >= 0.01 * (SELECT count(*) FROM e)
"""

CLUSTERS_SQL = LAYERS_CTE_SQL + """
, nodes AS (SELECT DISTINCT final_counterparty_name AS name FROM classified
            WHERE final_counterparty_name IS NOT NULL),
edges AS (SELECT DISTINCT final_counterparty_name AS name, counterparty_account_id AS acct FROM classified
          WHERE final_counterparty_name IS NOT NULL AND counterparty_account_id IS NOT NULL),
links AS (SELECT a.name AS a, b.name AS b FROM edges a JOIN edges b USING (acct)),
reach AS (
  WITH RECURSIVE r(src, dst) AS (
    SELECT name, name FROM nodes
    UNION
    SELECT r.src, l.b FROM r JOIN links l ON r.dst = l.a
  )
  SELECT * FROM r
)
SELECT src AS counterparty_name, min(dst) AS cluster_id, CAST(count(DISTINCT dst) AS BIGINT) AS cluster_size
FROM reach GROUP BY src
"""

NAME_VARIANTS_SQL = LAYERS_CTE_SQL + f"""
, names AS (
  SELECT final_counterparty_name AS name, count(*) AS n FROM classified
  WHERE final_counterparty_name IS NOT NULL GROUP BY final_counterparty_name),
normal AS (
  SELECT name, n,
         trim(regexp_replace(lower(nfc_normalize(name)), '[{UNICODE_WHITE_SPACE}]+', ' ', 'g'), ' ') AS normal_name
  FROM names)
SELECT normal_name, list_sort(list(name)) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM normal GROUP BY normal_name HAVING count(*) >= 2
"""

# Months with and without transactions of each account.
STATEMENT_COVERAGE_SQL = """
WITH covered AS (SELECT DISTINCT account_number, date_trunc('month', transactions_date) AS month FROM ledger_raw),
accounts AS (SELECT account_number, min(month) AS first, max(month) AS last, count(*) AS n FROM covered GROUP BY 1),
due AS (SELECT account_number, unnest(generate_series(first, (SELECT max(last) FROM accounts), INTERVAL 1 MONTH)) AS month FROM accounts),
missing AS (SELECT account_number, list(strftime(month, '%Y-%m') ORDER BY month) AS months
            FROM due ANTI JOIN covered USING (account_number, month) GROUP BY 1)
SELECT account_number, strftime(first, '%Y-%m') AS first_month, strftime(last, '%Y-%m') AS last_month,
       CAST(n AS INTEGER) AS months_covered, coalesce(months, []) AS missing_months
FROM accounts LEFT JOIN missing USING (account_number)
"""

# The day and the 29 calendar days before it.
ROLLING_SPENDING_SQL = LAYERS_CTE_SQL + """
, daily AS (
  SELECT account_number, booking_date, sum(amount) AS spent, count(*) AS n
  FROM classified WHERE is_expense AND booking_date IS NOT NULL GROUP BY ALL)
SELECT d.account_number, d.booking_date, CAST(sum(e.spent) AS BIGINT) AS spent_30d, CAST(sum(e.n) AS BIGINT) AS rows_30d
FROM daily d JOIN daily e ON e.account_number = d.account_number AND e.booking_date BETWEEN d.booking_date - 29 AND d.booking_date
GROUP BY ALL
"""

SPENDING_CUBE_SQL = LAYERS_CTE_SQL + """
, e AS (SELECT year(booking_date) AS y, month(booking_date) AS m, final_category AS c, amount FROM classified WHERE is_expense)
SELECT grouping(y) = 0 AS by_year, grouping(m) = 0 AS by_month, grouping(c) = 0 AS by_category,
       y AS spent_year, m AS spent_month, c AS category_name, CAST(sum(amount) AS BIGINT) AS total_spent, count(*) AS rows
FROM e GROUP BY CUBE (y, m, c)
"""

PAYMENT_CYCLES_SQL = LAYERS_CTE_SQL + """
, days AS (
  SELECT DISTINCT account_number, final_counterparty_name AS counterparty_name, booking_date
  FROM classified WHERE is_expense AND booking_date IS NOT NULL AND final_counterparty_name IS NOT NULL),
gaps AS (
  SELECT *, booking_date - lag(booking_date) OVER (PARTITION BY account_number, counterparty_name ORDER BY booking_date) AS gap FROM days),
pairs AS (
  SELECT account_number, counterparty_name, count(*) AS payment_days, median(gap) AS median_gap, max(booking_date) AS last_paid,
         CASE WHEN count(*) FILTER (gap BETWEEN 6 AND 8) > count(gap) / 2 THEN 'weekly'
              WHEN count(*) FILTER (gap BETWEEN 26 AND 35) > count(gap) / 2 THEN 'monthly'
              WHEN count(*) FILTER (gap BETWEEN 85 AND 97) > count(gap) / 2 THEN 'quarterly'
              WHEN count(*) FILTER (gap BETWEEN 355 AND 375) > count(gap) / 2 THEN 'yearly' END AS cycle
  FROM gaps GROUP BY ALL)
SELECT account_number, counterparty_name, CAST(payment_days AS INTEGER) AS payment_days, median_gap, cycle, last_paid,
       CAST(last_paid + CASE cycle WHEN 'weekly' THEN INTERVAL 7 DAY WHEN 'monthly' THEN INTERVAL 1 MONTH
                                   WHEN 'quarterly' THEN INTERVAL 3 MONTH WHEN 'yearly' THEN INTERVAL 12 MONTH END AS DATE) AS next_due
FROM pairs WHERE payment_days >= 3
"""

# Over rows loaded once: the running total of each booking month by load month.
SPENDING_RESTATEMENTS_SQL = "WITH once AS (" + ROWS_WITHOUT_RELOADS_SQL + "),\n" + layers_ctes("once") + """
, added AS (
  SELECT strftime(booking_date, '%Y-%m') AS year_month, strftime(ingested_at, '%Y-%m') AS load_month,
         count(*) AS added_rows, CAST(sum(amount) AS BIGINT) AS added_spent
  FROM classified WHERE is_expense GROUP BY ALL)
SELECT *, CAST(sum(added_spent) OVER (PARTITION BY year_month ORDER BY load_month NULLS FIRST) AS BIGINT) AS total_spent FROM added
"""
