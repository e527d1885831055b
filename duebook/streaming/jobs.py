"""Ready-made streaming queries of ``(spark, folder)``.

Each one treats the table file in ``folder`` as the delivery stream, runs
the streaming job until everything available has been processed
(``availableNow``), and returns the job's output table. Checkpoints and
outputs go to a fresh folder under the shared checkpoint directory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from duebook.operators.model import FIXED_SCORING_MODEL, RepaymentModel
from duebook.plans.inputs import REPORT_AS_OF, registry_input, unified
from duebook.schemas import DEBTOR_LEDGER_SCHEMA, MASTER_LEDGER_SCHEMA, PORTFOLIO_QUESTIONS_SCHEMA
from duebook.sources.workspace import job_folder
from duebook.streaming.ledger_stream import (
    LedgerUpsert,
    critical_alert_stream,
    persisted_registry,
    question_answer_stream,
    start_file_sink,
    start_monthly_pnl,
    start_new_account_scores,
    table_stream,
)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def unified_ledger_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the ledger deliveries into a keyed unified-ledger table."""
    work = job_folder(spark, "unified_ledger_upsert")
    registry = persisted_registry(registry_input(spark, folder))
    try:
        table = LedgerUpsert(spark, os.path.join(work, "table"), registry, as_of=REPORT_AS_OF)
        records = table_stream(spark, folder, "debtor_ledger", DEBTOR_LEDGER_SCHEMA)
        _run(table.start(records, os.path.join(work, "checkpoint")))
        return table.table()
    finally:
        registry.unpersist()


def streaming_critical_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerted records emitted once each as the ledger arrives."""
    work = job_folder(spark, "streaming_critical_alerts")
    registry = persisted_registry(registry_input(spark, folder))
    try:
        records = table_stream(spark, folder, "debtor_ledger", DEBTOR_LEDGER_SCHEMA)
        alerts = critical_alert_stream(records, registry, as_of=REPORT_AS_OF)
        out = os.path.join(work, "alerts")
        _run(start_file_sink(alerts, out, os.path.join(work, "checkpoint")))
    finally:
        registry.unpersist()
    return spark.read.parquet(out)


def streaming_monthly_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly net profit kept current as ledger records arrive."""
    work = job_folder(spark, "streaming_monthly_pnl")
    records = table_stream(spark, folder, "debtor_ledger", DEBTOR_LEDGER_SCHEMA)
    out = os.path.join(work, "monthly_pnl")
    registry = persisted_registry(registry_input(spark, folder))
    try:
        _run(start_monthly_pnl(records, registry, out, os.path.join(work, "checkpoint")))
    finally:
        registry.unpersist()
    return spark.read.parquet(out)


def streaming_question_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to questions as they arrive, against the current ledger."""
    work = job_folder(spark, "streaming_question_answers")
    questions = table_stream(spark, folder, "portfolio_questions", PORTFOLIO_QUESTIONS_SCHEMA)
    answers = question_answer_stream(questions, unified(spark, folder))
    out = os.path.join(work, "answers")
    _run(start_file_sink(answers, out, os.path.join(work, "checkpoint")))
    return spark.read.parquet(out)


def streaming_new_account_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Scores for new accounts as they arrive, with a saved model."""
    work = job_folder(spark, "streaming_new_account_scoring")
    model_path = os.path.join(work, "model")
    FIXED_SCORING_MODEL.save(spark, model_path)
    accounts = table_stream(spark, folder, "new_accounts", MASTER_LEDGER_SCHEMA)
    model, out = RepaymentModel.load(spark, model_path), os.path.join(work, "scores")
    _run(start_new_account_scores(accounts, model, REPORT_AS_OF, out, os.path.join(work, "checkpoint")))
    return spark.read.parquet(out).drop("batch")


# Reference SQL (DuckDB dialect): what the streaming jobs hold once every
# record has arrived.

UNIFIED_LEDGER_UPSERT_SQL = """
WITH latest AS (
  SELECT DISTINCT l.* FROM debtor_ledger l
  JOIN (SELECT debtor_id, max(received_at) AS received_at FROM debtor_ledger GROUP BY debtor_id) m
    ON l.debtor_id = m.debtor_id AND l.received_at = m.received_at
), unified AS (
  SELECT l.debtor_id, l.debtor_name, l.billing_month, l.original_debt, l.amount_paid, l.cost_to_acquire,
         r.is_blacklisted, r.has_external_debts,
         CAST(round(l.original_debt - l.amount_paid, 2) AS DECIMAL(18,2)) AS remaining_balance,
         CAST(round(l.amount_paid - l.cost_to_acquire, 2) AS DECIMAL(18,2)) AS net_profit,
         CAST(DATE '2027-01-01' - l.billing_month AS INTEGER) AS days_past_due,
         (round(l.original_debt - l.amount_paid, 2) > 0 AND (r.is_blacklisted OR r.has_external_debts)) AS critical_alert,
         l.received_at
  FROM latest l LEFT JOIN risk_registry r ON l.debtor_id = r.debtor_id
)
SELECT debtor_id, debtor_name, billing_month, original_debt, amount_paid, cost_to_acquire, is_blacklisted,
       has_external_debts, remaining_balance, net_profit, days_past_due, critical_alert,
       CASE WHEN critical_alert AND remaining_balance > 5000 THEN 'Severe' WHEN critical_alert THEN 'Critical'
            WHEN remaining_balance > 0 THEN 'Watch' ELSE 'Clear' END AS risk_tier,
       received_at
FROM unified
"""

STREAMING_CRITICAL_ALERTS_SQL = """
WITH unified AS (
  SELECT DISTINCT l.debtor_id, l.received_at, l.debtor_name,
         CAST(round(l.original_debt - l.amount_paid, 2) AS DECIMAL(18,2)) AS remaining_balance,
         CAST(DATE '2027-01-01' - l.billing_month AS INTEGER) AS days_past_due,
         (round(l.original_debt - l.amount_paid, 2) > 0 AND (r.is_blacklisted OR r.has_external_debts)) AS critical_alert
  FROM debtor_ledger l LEFT JOIN risk_registry r ON l.debtor_id = r.debtor_id
)
SELECT debtor_id, received_at, debtor_name, remaining_balance, days_past_due,
       CASE WHEN remaining_balance > 5000 THEN 'Severe' ELSE 'Critical' END AS risk_tier
FROM unified WHERE critical_alert
"""

STREAMING_MONTHLY_PNL_SQL = """
SELECT billing_month,
       CAST(coalesce(sum(round(amount_paid - cost_to_acquire, 2)), 0) AS DECIMAL(28,2)) AS total_net_profit,
       CASE WHEN coalesce(sum(round(amount_paid - cost_to_acquire, 2)), 0) >= 0 THEN 'Profit' ELSE 'Loss' END AS result
FROM debtor_ledger GROUP BY billing_month
"""
