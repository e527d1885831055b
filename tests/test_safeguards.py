"""Checks that must hold whatever a report filters, and figures that must not round or overflow on the way."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from duebook.operators import ledger as L
from duebook.operators import model as M
from duebook.operators import portfolio as P
from duebook.plans import ledger_jobs

LEDGER = "debtor_id long, debtor_name string, billing_month date, original_debt decimal(18,2), amount_paid decimal(18,2), cost_to_acquire decimal(18,2)"
REGISTRY = "debtor_id long, is_blacklisted boolean, has_external_debts boolean"


def _row(debtor, owed, paid):
    month = dt.date(2026, 1, 1)
    return (debtor, "A", month, owed if owed is None else Decimal(owed), Decimal(paid), Decimal(1))


def test_repeated_registry_ids_outside_the_ledger_are_harmless(spark):
    master = spark.createDataFrame([_row(1, "900", "0")], LEDGER)
    registry = spark.createDataFrame([(1, True, True), (7, True, True), (7, False, True)], REGISTRY)
    assert L.critical_accounts(L.unified_ledger(master, registry, as_of="2027-01-01")).count() == 1


def test_a_failed_rerun_leaves_the_earlier_ledger_readable(spark, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    master = spark.createDataFrame([_row(1, "900", "0")], LEDGER).withColumn("received_at", F.current_timestamp())
    master.write.parquet(f"{tables}/debtor_ledger.parquet")
    one = spark.createDataFrame([(1, True, True)], REGISTRY)
    one.write.parquet(f"{tables}/risk_registry.parquet")
    ledger_jobs.run_ledger_batch(spark, tables, out, rate=1)
    one.write.mode("append").parquet(f"{tables}/risk_registry.parquet")
    with pytest.raises(Exception, match="matches 2 risk registry rows"):
        ledger_jobs.run_ledger_batch(spark, tables, out, rate=1)
    assert ledger_jobs.read_written_ledger(spark, f"{out}/unified_ledger").count() == 1


def test_means_are_rounded_once(spark):
    balances = spark.range(200_001).select(
        F.when(F.col("id") < 100_000, F.lit(Decimal("10.01"))).otherwise(F.lit(Decimal("10.00"))).cast("decimal(18,2)")
        .alias("remaining_balance"), F.lit(False).alias("is_blacklisted"))
    assert P.portfolio_stats(balances).first()["mean_balance"] == Decimal("10.00")
    halves = spark.createDataFrame([(Decimal("-0.01"), True), (Decimal("0.00"), True)], "remaining_balance decimal(18,2), is_blacklisted boolean")
    assert P.portfolio_stats(halves).first()["mean_balance"] == Decimal("-0.01")


def test_auc_of_more_pairs_than_a_long_holds(spark):
    counts = spark.createDataFrame([(4_000_000_000, 4_000_000_000)], "n_pos long, n_neg long")
    assert counts.select(M._share_won(F.lit(8e18))).first()[0] == pytest.approx(0.5)


def test_binned_auc_with_one_frequent_score(spark):
    """Most positives share a score that lies just above the few negatives."""
    rows = [(0.5, 1)] * 6000 + [(0.4999, 0)] * 40 + [(0.9, 0)] * 60
    scored = spark.createDataFrame(rows, f"{M.PROBABILITY} double, {M.LABEL} int")
    exact = M.auc(scored).first()["auc"]
    assert exact == pytest.approx(0.4)
    assert M.binned_auc_by_scope(scored, scope_col=None).first()["auc"] == pytest.approx(exact, abs=0.005)
