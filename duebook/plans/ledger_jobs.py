"""Ledger jobs and ready-made ledger, notice and portfolio queries.

``run_ledger_batch`` is the whole batch run: read and check both inputs,
convert to the reporting currency, join with the duplicate guard, derive
tiers, and write the ledger with its side outputs (rate audit, notice
queue, monthly profit). The ledger is written once and read back, so the
side outputs reuse it instead of recomputing the join, and a rerun replaces
every output.

The query functions take ``(spark, folder)``, where ``folder`` holds the
tables as ``<name>.parquet``, and return a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.operators import ledger as L
from duebook.operators import movements
from duebook.operators import notices as N
from duebook.operators import portfolio as P
from duebook.operators.questions import requested_ids
from duebook.operators.sql_requests import run_requests
from duebook.plans.inputs import (
    REPORT_AS_OF,
    REPORTING_RATE,
    ledger_input,
    questions_input,
    registry_input,
    unified,
)
from duebook.schemas import MASTER_LEDGER_CONTRACT, RISK_REGISTRY_CONTRACT, UNIFIED_LEDGER_COLUMNS
from duebook.sources.contracts import schema_report
from duebook.sources.csv_io import write_table
from duebook.sources.tables import load_validated, read_declared, read_table
from duebook.sources.workspace import current_table, replace_table, table_folder

log = logging.getLogger(__name__)

LEDGER_TABLE, RATE_AUDIT_TABLE, QUEUE_TABLE, MONTHLY_TABLE, CUBE_TABLE = (
    "unified_ledger",
    "rate_audit",
    "notification_queue",
    "monthly_pnl",
    "portfolio_cube",
)


def run_ledger_batch(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    rate=REPORTING_RATE,
    as_of: dt.date | str | None = None,
    fmt: str = "parquet",
    partition_by_month: bool = False,
    input_fmt: str = "parquet",
) -> DataFrame:
    """Whole batch ledger run; returns the written unified ledger.

    The inputs are ``<folder>/<name>.parquet``, or ``<folder>/<name>.csv``
    with ``input_fmt="csv"``; each may be one file or a folder of files.

    Writes ``unified_ledger``, ``rate_audit``, ``notification_queue`` and
    ``monthly_pnl`` under ``out_dir`` (Parquet, or CSV with ``fmt="csv"``),
    replacing earlier runs, and ``portfolio_cube``, from which the portfolio
    reports can be given without the ledger. ``partition_by_month`` writes the
    ledger in one folder per billing month, so month-filtered reports read
    only their months.
    Fails before replacing anything when a contract is broken or a ledger id
    matches several registry rows: the earlier run's tables stay readable.
    """
    ledger = unified(spark, folder, rate=rate, as_of=as_of, fmt=input_fmt)

    ledger_path = os.path.join(out_dir, LEDGER_TABLE)
    # The ledger is written once as Parquet and read back, so the side
    # outputs reuse it instead of recomputing the join.
    written = _in_order(replace_table(ledger, ledger_path, "billing_month" if partition_by_month else None))
    cube = replace_table(P.portfolio_cube(written), os.path.join(out_dir, CUBE_TABLE))
    if fmt != "parquet":
        write_table(written, os.path.join(out_dir, f"{LEDGER_TABLE}_{fmt}"), fmt)

    write_table(L.rate_audit(spark, rate), os.path.join(out_dir, RATE_AUDIT_TABLE), fmt)
    write_table(N.notification_queue(written), os.path.join(out_dir, QUEUE_TABLE), fmt)
    write_table(P.monthly_pnl(cube), os.path.join(out_dir, MONTHLY_TABLE), fmt)
    log.info("ledger batch run written to %s", out_dir)
    return written


def read_written_ledger(spark: SparkSession, path: str) -> DataFrame:
    """A unified ledger written by the batch run, in ledger column order.

    Reports over a large ledger should read this table rather than rejoin
    the inputs; a month-partitioned table is pruned by month filters.
    """
    return _in_order(current_table(spark, path))


def _in_order(df: DataFrame) -> DataFrame:
    return df.select(
        *[F.col(c).cast("date").alias(c) if c == "billing_month" else F.col(c) for c in UNIFIED_LEDGER_COLUMNS]
    )


# Ready-made queries -------------------------------------------------------


def ledger_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """The batch run at the reporting rate, replacing the earlier run over the same tables."""
    return run_ledger_batch(spark, folder, table_folder(spark, folder, "ledger_batch_run"), REPORTING_RATE, REPORT_AS_OF)


def unified_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger record with its registry flags, balance, profit, age, alert and tier."""
    return unified(spark, folder)


def ledger_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The newest delivered version of each debtor's account record."""
    return L.latest_versions(ledger_input(spark, folder))


def load_validated_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger checked against the master-ledger contract, billing month as a date."""
    return load_validated(
        read_table(spark, folder, "debtor_ledger"), MASTER_LEDGER_CONTRACT, "debtor_ledger", report=True
    )


def validate_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and contract column: present, of a fitting type, or not."""
    tables = [
        ("debtor_ledger", read_table(spark, folder, "debtor_ledger"), MASTER_LEDGER_CONTRACT),
        ("new_accounts", read_table(spark, folder, "new_accounts"), MASTER_LEDGER_CONTRACT),
        ("invoice_delays", read_table(spark, folder, "invoice_delays"), MASTER_LEDGER_CONTRACT),
        ("risk_registry", read_table(spark, folder, "risk_registry"), RISK_REGISTRY_CONTRACT),
    ]
    return schema_report(spark, tables)


def registry_join_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Registry ids repeated in the registry that the ledger also holds (empty is safe)."""
    return L.registry_join_guard(ledger_input(spark, folder), registry_input(spark, folder))


def registry_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Debtors in the ledger, the registry or both, what they owe, and whose flags conflict."""
    return L.registry_coverage(ledger_input(spark, folder), registry_input(spark, folder))


def cash_collected_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Money collected and reversed per month, from the changes between successive ledger records."""
    return movements.cash_collected_by_month(ledger_input(spark, folder))


def month_end_book(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts and money owed as known at the end of each month."""
    return movements.month_end_book(ledger_input(spark, folder))


def invoice_payment_history(spark: SparkSession, folder: str) -> DataFrame:
    """For each invoice, how often its customer was known to have paid late by then."""
    return movements.invoice_payment_history(read_declared(spark, folder, "invoice_delays"))


def convert_currency(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger's money columns restated at the reporting rate, unrounded."""
    return L.convert_currency(ledger_input(spark, folder), REPORTING_RATE)


def restate_ledger_currency(spark: SparkSession, folder: str) -> DataFrame:
    """A finished unified ledger restated at the reporting rate; tiers kept."""
    return L.restate_currency(unified(spark, folder), REPORTING_RATE)


def merge_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The plain left join of ledger and registry, every ledger row kept."""
    return L.merge_registry(ledger_input(spark, folder), registry_input(spark, folder))


def critical_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Unified-ledger rows whose critical alert is true."""
    return L.critical_accounts(unified(spark, folder))


def settled_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Settled or overpaid rows with their flags, showing none is alerted."""
    return L.settled_accounts(unified(spark, folder))


def notification_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Alerted accounts with key figures and both notice drafts, written over the previous queue."""
    return replace_table(N.notification_queue(unified(spark, folder)), table_folder(spark, folder, QUEUE_TABLE))


def email_drafts(spark: SparkSession, folder: str) -> DataFrame:
    """A formal email notice per alerted account."""
    return N.email_drafts(unified(spark, folder))


def sms_drafts(spark: SparkSession, folder: str) -> DataFrame:
    """An SMS notice per alerted account, short form when the full text is too long."""
    return N.sms_drafts(unified(spark, folder))


def monthly_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Net profit per billing month, labelled Profit or Loss, written over the previous table."""
    return replace_table(P.monthly_pnl(unified(spark, folder)), table_folder(spark, folder, MONTHLY_TABLE))


def portfolio_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger summed up by month, tier, alert and flags, written over the previous summary."""
    return replace_table(P.portfolio_cube(unified(spark, folder)), table_folder(spark, folder, CUBE_TABLE))


def balance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Balances in 30 shared equal-width bins, per alert status."""
    return P.balance_histogram(unified(spark, folder))


def risk_matrix_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts per 30-day by 1,000 balance cell, per risk tier."""
    return P.risk_matrix(unified(spark, folder), cell_days=30, cell_balance=1000)


def portfolio_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts, alerts, total outstanding and total net profit."""
    return P.portfolio_kpis(unified(spark, folder))


def quick_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Alert and Severe counts, total outstanding and the most common tier."""
    return P.quick_insights(unified(spark, folder))


def tier_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per risk tier."""
    return P.tier_breakdown(unified(spark, folder))


def ledger_aging_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts and their balances per band of days overdue."""
    return P.aging_buckets(unified(spark, folder))


def alert_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The four most urgent alerted accounts with a one-line description."""
    return P.alert_feed(unified(spark, folder))


def top_balances(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest remaining balances."""
    return P.top_balances(unified(spark, folder))


def critical_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Alerted accounts out of all accounts, and their balance."""
    return P.critical_exposure(unified(spark, folder))


def profit_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Overall net profit or loss and its absolute amount."""
    return P.profit_verdict(unified(spark, folder))


def portfolio_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Blacklisted count, mean remaining balance and account count."""
    return P.portfolio_stats(unified(spark, folder))


def portfolio_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary figures for the whole ledger and for alerted accounts."""
    return P.portfolio_summary(unified(spark, folder))


def account_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows of every debtor the question log names."""
    return unified(spark, folder, debtors=requested_ids(questions_input(spark, folder)))


def browse_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Second page of ten accounts matching 'müller', largest balance first."""
    return P.browse_accounts(unified(spark, folder), search="müller", page=1, page_size=10)


def format_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger as report text: currency amounts, capitalised flags and tiers, highlights."""
    return P.format_accounts(unified(spark, folder))


def approx_balance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate balance quartiles and 99th percentile per risk tier."""
    return P.approx_balance_quantiles(unified(spark, folder))


def ledger_sql_view(spark: SparkSession, folder: str) -> DataFrame:
    """Registers the ledger as the SQL view ``ledger`` and returns it through SQL."""
    view = P.register_ledger_view(unified(spark, folder))
    return spark.sql(f"SELECT * FROM {view}")


#: What an assistant might ask of the ledger, allowed and not.
SQL_REQUESTS = (
    "SELECT * FROM ledger WHERE critical_alert AND remaining_balance > 5000",
    "select risk_tier, sum(remaining_balance) from LEDGER group by risk_tier",
    "WITH a AS (SELECT debtor_id FROM ledger) SELECT DISTINCT debtor_id FROM a",
    "SELECT debtor_id, '; DROP TABLE ledger' AS note FROM ledger",
    "SELECT no_such_column FROM ledger",
    "SELECT * FROM ledger JOIN risk_registry USING (debtor_id)",
    "CREATE TABLE copied AS SELECT * FROM ledger",
    "SELECT * FROM ledger; DROP TABLE ledger",
)


def ledger_sql_requests(spark: SparkSession, folder: str, requests=SQL_REQUESTS) -> DataFrame:
    """Runs SQL requests that only read the ledger and refuses the others: request, status, n_rows."""
    report, _ = run_requests(spark, unified(spark, folder), requests)
    for number, status, _, reason in report:
        if reason:
            log.warning("SQL request %d %s: %s", number, status, reason)
    return spark.createDataFrame([row[:3] for row in report], "request int, status string, n_rows long")


def flagged_above_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Alerted accounts above a 5,000 balance, through SQL on the ledger view."""
    view = P.register_ledger_view(unified(spark, folder))
    return P.flagged_above_balance(spark, view, threshold=5000)


def tier_balance_total(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and total balance per tier, through SQL on the ledger view."""
    view = P.register_ledger_view(unified(spark, folder))
    return P.tier_balance_total(spark, view)


# Reference SQL (DuckDB dialect) over the raw tables, used to test the
# queries above. The unified ledger at rate 1 and the reporting date is the
# common starting point.

UNIFIED_LEDGER_CTE = """
WITH unified AS (
  SELECT l.debtor_id, l.debtor_name, l.billing_month, l.original_debt, l.amount_paid, l.cost_to_acquire,
         r.is_blacklisted, r.has_external_debts,
         CAST(round(l.original_debt - l.amount_paid, 2) AS DECIMAL(18,2)) AS remaining_balance,
         CAST(round(l.amount_paid - l.cost_to_acquire, 2) AS DECIMAL(18,2)) AS net_profit,
         CAST(DATE '2027-01-01' - l.billing_month AS INTEGER) AS days_past_due,
         (round(l.original_debt - l.amount_paid, 2) > 0 AND (r.is_blacklisted OR r.has_external_debts)) AS critical_alert
  FROM debtor_ledger l LEFT JOIN risk_registry r ON l.debtor_id = r.debtor_id
), ledger AS (
  SELECT *, CASE WHEN critical_alert AND remaining_balance > 5000 THEN 'Severe'
                 WHEN critical_alert THEN 'Critical'
                 WHEN remaining_balance > 0 THEN 'Watch'
                 ELSE 'Clear' END AS risk_tier
  FROM unified
)
"""

UNIFIED_LEDGER_SQL = UNIFIED_LEDGER_CTE + "SELECT * FROM ledger"

LEDGER_BATCH_RUN_SQL = """
WITH conv AS (
  SELECT debtor_id, debtor_name, billing_month,
         CAST(original_debt * 16.5 AS DECIMAL(22,3)) AS original_debt,
         CAST(amount_paid * 16.5 AS DECIMAL(22,3)) AS amount_paid,
         CAST(cost_to_acquire * 16.5 AS DECIMAL(22,3)) AS cost_to_acquire
  FROM debtor_ledger
), unified AS (
  SELECT c.*, r.is_blacklisted, r.has_external_debts,
         CAST(round(c.original_debt - c.amount_paid, 2) AS DECIMAL(18,2)) AS remaining_balance,
         CAST(round(c.amount_paid - c.cost_to_acquire, 2) AS DECIMAL(18,2)) AS net_profit,
         CAST(DATE '2027-01-01' - c.billing_month AS INTEGER) AS days_past_due
  FROM conv c LEFT JOIN risk_registry r ON c.debtor_id = r.debtor_id
), alerted AS (
  SELECT *, (remaining_balance > 0 AND (is_blacklisted OR has_external_debts)) AS critical_alert FROM unified
)
SELECT debtor_id, debtor_name, billing_month, original_debt, amount_paid, cost_to_acquire,
       is_blacklisted, has_external_debts, remaining_balance, net_profit, days_past_due, critical_alert,
       CASE WHEN critical_alert AND remaining_balance > 82500 THEN 'Severe'
            WHEN critical_alert THEN 'Critical'
            WHEN remaining_balance > 0 THEN 'Watch' ELSE 'Clear' END AS risk_tier
FROM alerted
"""

LEDGER_LATEST_VERSIONS_SQL = """
SELECT DISTINCT l.* FROM debtor_ledger l
JOIN (SELECT debtor_id, max(received_at) AS received_at FROM debtor_ledger GROUP BY debtor_id) m
  ON l.debtor_id = m.debtor_id AND l.received_at = m.received_at
"""

LOAD_VALIDATED_LEDGER_SQL = "SELECT * FROM debtor_ledger"

REGISTRY_JOIN_GUARD_SQL = """
SELECT r.debtor_id, r.registry_rows, l.ledger_rows
FROM (SELECT debtor_id, count(*) AS registry_rows FROM risk_registry WHERE debtor_id IS NOT NULL
      GROUP BY debtor_id HAVING count(*) > 1) r
JOIN (SELECT debtor_id, count(*) AS ledger_rows FROM debtor_ledger GROUP BY debtor_id) l USING (debtor_id)
"""

CONVERT_CURRENCY_SQL = """
SELECT debtor_id, debtor_name, billing_month,
       CAST(original_debt * 16.5 AS DECIMAL(22,3)) AS original_debt,
       CAST(amount_paid * 16.5 AS DECIMAL(22,3)) AS amount_paid,
       CAST(cost_to_acquire * 16.5 AS DECIMAL(22,3)) AS cost_to_acquire,
       received_at
FROM debtor_ledger
"""

RESTATE_LEDGER_CURRENCY_SQL = UNIFIED_LEDGER_CTE + """
SELECT debtor_id, debtor_name, billing_month,
       CAST(original_debt * 16.5 AS DECIMAL(22,3)) AS original_debt,
       CAST(amount_paid * 16.5 AS DECIMAL(22,3)) AS amount_paid,
       CAST(cost_to_acquire * 16.5 AS DECIMAL(22,3)) AS cost_to_acquire,
       is_blacklisted, has_external_debts,
       CAST(remaining_balance * 16.5 AS DECIMAL(22,3)) AS remaining_balance,
       CAST(net_profit * 16.5 AS DECIMAL(22,3)) AS net_profit,
       days_past_due, critical_alert, risk_tier
FROM ledger
"""

MERGE_REGISTRY_SQL = """
SELECT l.*, r.is_blacklisted, r.has_external_debts
FROM debtor_ledger l LEFT JOIN risk_registry r ON l.debtor_id = r.debtor_id
"""

CRITICAL_ACCOUNTS_SQL = UNIFIED_LEDGER_CTE + "SELECT * FROM ledger WHERE critical_alert"

SETTLED_ACCOUNTS_SQL = UNIFIED_LEDGER_CTE + """
SELECT debtor_id, original_debt, amount_paid, remaining_balance, is_blacklisted, has_external_debts, critical_alert
FROM ledger WHERE remaining_balance <= 0
"""

MONTHLY_PNL_SQL = UNIFIED_LEDGER_CTE + """
SELECT billing_month, CAST(coalesce(sum(net_profit), 0) AS DECIMAL(28,2)) AS total_net_profit,
       CASE WHEN coalesce(sum(net_profit), 0) >= 0 THEN 'Profit' ELSE 'Loss' END AS result
FROM ledger GROUP BY billing_month
"""

PORTFOLIO_CUBE_SQL = UNIFIED_LEDGER_CTE + """
SELECT billing_month, risk_tier, critical_alert, is_blacklisted, has_external_debts, count(*) AS n,
       count(remaining_balance) AS n_with_balance,
       CAST(coalesce(sum(remaining_balance), 0) AS DECIMAL(28,2)) AS total_balance,
       CAST(coalesce(sum(net_profit), 0) AS DECIMAL(28,2)) AS total_net_profit
FROM ledger GROUP BY ALL
"""

BALANCE_HISTOGRAM_SQL = UNIFIED_LEDGER_CTE + """
, rows AS (SELECT remaining_balance AS x, critical_alert FROM ledger WHERE remaining_balance IS NOT NULL)
, b AS (SELECT CAST(min(x) * 100 AS HUGEINT) AS lo, CAST(max(x) * 100 AS HUGEINT) AS hi, min(x) AS lo_m, max(x) AS hi_m FROM rows)
, binned AS (
  SELECT CASE WHEN b.hi = b.lo THEN 0
              ELSE CAST((58 * (CAST(x * 100 AS HUGEINT) - b.lo) + (b.hi - b.lo) - 1) // (2 * (b.hi - b.lo)) AS INTEGER) END AS bin,
         critical_alert, b.lo_m, b.hi_m
  FROM rows, b)
SELECT bin, critical_alert,
       CASE WHEN min(hi_m) = min(lo_m) THEN CAST(min(lo_m) AS DOUBLE)
            ELSE CAST(min(lo_m) AS DOUBLE) + bin * CAST(min(hi_m) - min(lo_m) AS DOUBLE) / 29.0 END AS bin_center,
       count(*) AS n
FROM binned GROUP BY bin, critical_alert
"""

RISK_MATRIX_CELLS_SQL = UNIFIED_LEDGER_CTE + """
SELECT CAST(floor(days_past_due / 30) AS BIGINT) AS days_cell,
       CAST(floor(remaining_balance / 1000) AS BIGINT) AS balance_cell,
       risk_tier, count(*) AS n
FROM ledger WHERE days_past_due IS NOT NULL AND remaining_balance IS NOT NULL
GROUP BY 1, 2, 3
"""

PORTFOLIO_KPIS_SQL = UNIFIED_LEDGER_CTE + """
SELECT count(*) AS accounts, count(*) FILTER (WHERE critical_alert) AS alerts,
       CAST(coalesce(sum(remaining_balance), 0) AS DECIMAL(28,2)) AS total_outstanding,
       CAST(coalesce(sum(net_profit), 0) AS DECIMAL(28,2)) AS total_net_profit
FROM ledger
"""

QUICK_INSIGHTS_SQL = UNIFIED_LEDGER_CTE + """
, top AS (SELECT risk_tier FROM ledger WHERE risk_tier IS NOT NULL GROUP BY risk_tier
          ORDER BY count(*) DESC, risk_tier LIMIT 1)
SELECT count(*) FILTER (WHERE critical_alert) AS alert_count,
       count(*) FILTER (WHERE risk_tier = 'Severe') AS severe_count,
       CAST(coalesce(sum(remaining_balance), 0) AS DECIMAL(28,2)) AS total_outstanding,
       (SELECT risk_tier FROM top) AS top_tier,
       coalesce((SELECT risk_tier FROM top) || ' contains the most accounts', 'No risk-tier information available') AS insight
FROM ledger
"""

LEDGER_AGING_BUCKETS_SQL = (
    UNIFIED_LEDGER_CTE
    + """
SELECT CASE WHEN days_past_due IS NULL THEN 'Unknown' WHEN days_past_due < 0 THEN 'Not due'
            WHEN days_past_due <= 30 THEN '0-30' WHEN days_past_due <= 90 THEN '31-90'
            WHEN days_past_due <= 180 THEN '91-180' ELSE '181+' END AS aging_band,
       count(*) AS n, CAST(coalesce(sum(remaining_balance), 0) AS DECIMAL(28,2)) AS total_balance
FROM unified GROUP BY 1
"""
)

TIER_BREAKDOWN_SQL = UNIFIED_LEDGER_CTE + "SELECT risk_tier, count(*) AS n FROM ledger GROUP BY risk_tier"

ALERT_FEED_SQL = UNIFIED_LEDGER_CTE + """
SELECT CAST(row_number() OVER (ORDER BY days_past_due DESC NULLS LAST, remaining_balance DESC NULLS LAST, debtor_id) AS INTEGER) AS position,
       debtor_id, debtor_name, remaining_balance, days_past_due, risk_tier,
       CASE WHEN days_past_due > 0 THEN 'Payment overdue by ' || days_past_due || ' days'
            ELSE 'Critical account requires review' END AS description
FROM ledger WHERE critical_alert
ORDER BY position LIMIT 4
"""

TOP_BALANCES_SQL = UNIFIED_LEDGER_CTE + """
SELECT CAST(row_number() OVER (ORDER BY remaining_balance DESC NULLS LAST, debtor_id) AS INTEGER) AS position,
       debtor_id, debtor_name, remaining_balance
FROM ledger ORDER BY position LIMIT 5
"""

CRITICAL_EXPOSURE_SQL = UNIFIED_LEDGER_CTE + """
SELECT count(*) FILTER (WHERE critical_alert) AS alerted, count(*) AS accounts,
       CAST(coalesce(sum(remaining_balance) FILTER (WHERE critical_alert), 0) AS DECIMAL(28,2)) AS alerted_balance
FROM ledger
"""

PROFIT_VERDICT_SQL = UNIFIED_LEDGER_CTE + """
, t AS (SELECT CAST(coalesce(sum(net_profit), 0) AS DECIMAL(28,2)) AS total FROM ledger)
SELECT total AS total_net_profit, CASE WHEN total >= 0 THEN 'net profit' ELSE 'net loss' END AS verdict,
       abs(total) AS amount FROM t
"""

PORTFOLIO_STATS_SQL = UNIFIED_LEDGER_CTE + """
SELECT count(*) FILTER (WHERE is_blacklisted) AS blacklisted,
       CAST(round(avg(CAST(remaining_balance AS DECIMAL(38,10))), 2) AS DECIMAL(18,2)) AS mean_balance,
       count(*) AS accounts
FROM ledger
"""

PORTFOLIO_SUMMARY_SQL = UNIFIED_LEDGER_CTE + """
, scoped AS (SELECT 'all' AS scope, * FROM ledger UNION ALL SELECT 'flagged' AS scope, * FROM ledger WHERE critical_alert)
, tiers AS (SELECT scope, risk_tier, count(*) AS n FROM scoped GROUP BY scope, risk_tier)
, tier_text AS (SELECT scope, string_agg(risk_tier || ': ' || n, ', ' ORDER BY risk_tier) AS tier_counts
                FROM tiers WHERE risk_tier IS NOT NULL GROUP BY scope)
, scopes AS (SELECT * FROM (VALUES ('all'), ('flagged')) v(scope))
SELECT s.scope, count(l.scope) AS accounts,
       count(*) FILTER (WHERE l.critical_alert) AS alerts,
       CAST(coalesce(sum(l.remaining_balance), 0) AS DECIMAL(28,2)) AS outstanding,
       CAST(coalesce(sum(l.net_profit), 0) AS DECIMAL(28,2)) AS net_profit,
       coalesce(min(t.tier_counts), '') AS tier_counts,
       count(*) FILTER (WHERE l.is_blacklisted) AS blacklisted,
       count(*) FILTER (WHERE l.has_external_debts) AS external_debts
FROM scopes s LEFT JOIN scoped l ON l.scope = s.scope LEFT JOIN tier_text t ON t.scope = s.scope
GROUP BY s.scope
"""

ACCOUNT_LOOKUP_SQL = UNIFIED_LEDGER_CTE + """
, ids AS (SELECT DISTINCT TRY_CAST(NULLIF(regexp_extract(question, '(?i)debtor[_\\s]?([0-9]+)', 1), '') AS BIGINT) AS debtor_id
          FROM portfolio_questions)
SELECT * FROM ledger WHERE debtor_id IN (SELECT debtor_id FROM ids WHERE debtor_id IS NOT NULL)
"""

BROWSE_ACCOUNTS_SQL = UNIFIED_LEDGER_CTE + """
, m AS (SELECT * FROM ledger
        WHERE contains(lower(debtor_name), 'müller') OR contains(lower(risk_tier), 'müller')
           OR contains(CAST(debtor_id AS VARCHAR), 'müller'))
, numbered AS (SELECT row_number() OVER (ORDER BY remaining_balance DESC NULLS LAST, debtor_id) AS rn, * FROM m)
SELECT CAST(rn AS INTEGER) AS position, debtor_id, debtor_name, remaining_balance, days_past_due, critical_alert, risk_tier
FROM numbered WHERE rn BETWEEN 11 AND 20
"""

FLAGGED_ABOVE_BALANCE_ORACLE_SQL = UNIFIED_LEDGER_CTE + "SELECT * FROM ledger WHERE critical_alert AND remaining_balance > 5000"

TIER_BALANCE_TOTAL_ORACLE_SQL = UNIFIED_LEDGER_CTE + """
SELECT risk_tier, count(*) AS n, CAST(coalesce(sum(remaining_balance), 0) AS DECIMAL(28,2)) AS total_balance
FROM ledger GROUP BY risk_tier
"""

CASH_COLLECTED_BY_MONTH_SQL = """
WITH versions AS (
  SELECT DISTINCT debtor_id, received_at, amount_paid FROM debtor_ledger WHERE amount_paid IS NOT NULL
), payments AS (
  SELECT CAST(date_trunc('month', received_at AT TIME ZONE 'UTC') AS DATE) AS month,
         amount_paid - lag(amount_paid) OVER (PARTITION BY debtor_id ORDER BY received_at) AS payment
  FROM versions
)
SELECT month, count(*) FILTER (WHERE payment > 0) AS n_payments,
       CAST(coalesce(sum(payment) FILTER (WHERE payment > 0), 0) AS DECIMAL(28,2)) AS collected,
       count(*) FILTER (WHERE payment < 0) AS n_reversals,
       CAST(coalesce(-sum(payment) FILTER (WHERE payment < 0), 0) AS DECIMAL(28,2)) AS reversed
FROM payments WHERE payment <> 0 GROUP BY month
"""

INVOICE_PAYMENT_HISTORY_SQL = """
WITH i AS (SELECT DISTINCT invoice_id, cust_num, invoice_date, due_date, delay_flag FROM invoice_delays)
SELECT a.invoice_id, a.cust_num, count(b.invoice_id) AS prior_due,
       count(*) FILTER (WHERE b.delay_flag <> 0) AS prior_late,
       count(*) FILTER (WHERE b.delay_flag <> 0) / nullif(count(b.invoice_id), 0) AS late_share
FROM i a LEFT JOIN i b
  ON a.cust_num = b.cust_num AND a.invoice_id <> b.invoice_id AND b.due_date < a.invoice_date AND b.delay_flag IS NOT NULL
GROUP BY a.invoice_id, a.cust_num
"""

REGISTRY_COVERAGE_SQL = """
WITH latest AS (
  SELECT debtor_id, any_value(original_debt - amount_paid) AS balance FROM (
    SELECT *, rank() OVER (PARTITION BY debtor_id ORDER BY received_at DESC) AS age FROM debtor_ledger) WHERE age = 1
  GROUP BY debtor_id
), flags AS (
  SELECT debtor_id, count(*) > 1 AS conflicting
  FROM (SELECT DISTINCT debtor_id, is_blacklisted, has_external_debts FROM risk_registry) GROUP BY debtor_id
)
SELECT CASE WHEN l.debtor_id IS NULL THEN 'registry only' WHEN f.debtor_id IS NULL THEN 'ledger only' ELSE 'both' END AS coverage,
       count(*) AS n_debtors, CAST(coalesce(sum(balance), 0) AS DECIMAL(28,2)) AS total_balance,
       count(*) FILTER (WHERE conflicting) AS n_conflicting
FROM latest l FULL JOIN flags f ON l.debtor_id = f.debtor_id GROUP BY 1
"""

MONTH_END_BOOK_SQL = """
WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(received_at AT TIME ZONE 'UTC')),
                                     date_trunc('month', max(received_at AT TIME ZONE 'UTC')), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM debtor_ledger
), versions AS (
  SELECT DISTINCT debtor_id, CAST(date_trunc('month', received_at AT TIME ZONE 'UTC') AS DATE) AS arrived, received_at,
         original_debt - amount_paid AS balance
  FROM debtor_ledger
), states AS (
  SELECT m.month, v.*, min(arrived) OVER (PARTITION BY m.month, debtor_id) AS first_month,
         row_number() OVER (PARTITION BY m.month, debtor_id ORDER BY received_at DESC) AS age
  FROM months m LEFT JOIN versions v ON v.arrived <= m.month
)
SELECT month, count(debtor_id) AS n_accounts, count(*) FILTER (WHERE first_month = month) AS n_new,
       count(*) FILTER (WHERE balance > 0) AS n_owing,
       CAST(coalesce(sum(balance) FILTER (WHERE balance > 0), 0) AS DECIMAL(28,2)) AS total_owed,
       CAST(coalesce(-sum(balance) FILTER (WHERE balance < 0), 0) AS DECIMAL(28,2)) AS total_overpaid
FROM states WHERE age = 1 GROUP BY month
"""
