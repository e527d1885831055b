"""Ledger rules on small hand-built rows: tiers, alerts, the join guard, conversion."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from duebook.operators import ledger as L
from duebook.schemas import MASTER_LEDGER_SCHEMA, RISK_REGISTRY_SCHEMA

D = Decimal
AS_OF = dt.date(2027, 1, 1)


def master(spark, rows):
    return spark.createDataFrame(rows, MASTER_LEDGER_SCHEMA)


def registry(spark, rows):
    return spark.createDataFrame(rows, RISK_REGISTRY_SCHEMA)


def row(i, debt, paid, cost="10.00", month=dt.date(2026, 12, 1), name=None):
    """A made-up ledger record for the test."""
    return (i, name or f"Debtor_{i:04d}", month, D(debt) if debt is not None else None,
            D(paid) if paid is not None else None, D(cost) if cost is not None else None)


def by_id(df):
    return {r["debtor_id"]: r for r in df.collect()}


def test_tiers_alerts_and_settled_accounts(spark):
    m = master(spark, [
        row(1, "5000.00", "5000.00"),          # settled, both flags: no alert, Clear
        row(2, "5000.00", "0.00"),             # alerted at exactly 5000: Critical
        row(3, "5000.01", "0.00"),             # alerted above 5000: Severe
        row(4, "100.00", "300.00"),            # overpaid and blacklisted: Clear
        row(5, "100.00", "0.00"),              # owing, absent from registry: null alert, Watch
        row(6, "100.00", None),                # null balance: Clear
        row(7, "100.00", "0.00"),              # owing, flags false: Watch
    ])
    r = registry(spark, [(1, True, True), (2, True, False), (3, False, True), (4, True, False),
                         (6, False, False), (7, False, False)])
    out = by_id(L.unified_ledger(m, r, as_of=AS_OF))
    assert (out[1]["critical_alert"], out[1]["risk_tier"]) == (False, "Clear")
    assert (out[2]["critical_alert"], out[2]["risk_tier"]) == (True, "Critical")
    assert (out[3]["critical_alert"], out[3]["risk_tier"]) == (True, "Severe")
    assert out[4]["remaining_balance"] == D("-200.00")
    assert (out[4]["critical_alert"], out[4]["risk_tier"]) == (False, "Clear")
    assert out[5]["critical_alert"] is None and out[5]["risk_tier"] == "Watch"
    assert out[5]["is_blacklisted"] is None
    assert out[6]["remaining_balance"] is None and out[6]["risk_tier"] == "Clear"
    assert (out[7]["critical_alert"], out[7]["risk_tier"]) == (False, "Watch")
    assert out[2]["days_past_due"] == 31


def test_post_dated_billing_gives_negative_age(spark):
    m = master(spark, [row(1, "10.00", "0.00", month=dt.date(2027, 2, 1))])
    out = L.unified_ledger(m, registry(spark, [(1, True, False)]), as_of=AS_OF).first()
    assert out["days_past_due"] == -31


def test_fill_missing_flags_reads_missing_as_false(spark):
    m = master(spark, [row(5, "100.00", "0.00")])
    out = L.unified_ledger(m, registry(spark, []), as_of=AS_OF, fill_missing_flags=True).first()
    assert out["critical_alert"] is False and out["risk_tier"] == "Watch"


def test_conversion_is_exact_and_scales_the_severe_cutoff(spark):
    m = master(spark, [row(1, "5000.01", "0.00", cost="0.01"), row(2, "5000.00", "0.00")])
    r = registry(spark, [(1, True, False), (2, True, False)])
    conv = by_id(L.convert_currency(m, 16.5))
    assert conv[1]["cost_to_acquire"] == D("0.165")
    assert str(L.convert_currency(m, 16.5).schema["original_debt"].dataType) == "DecimalType(22,3)"
    out = by_id(L.unified_ledger(m, r, rate=16.5, as_of=AS_OF))
    assert out[2]["remaining_balance"] == D("82500.00") and out[2]["risk_tier"] == "Critical"
    assert out[1]["risk_tier"] == "Severe"
    assert out[1]["net_profit"] == D("-0.17")  # 0 - 0.165 rounds half-up (away from zero)


def test_small_balance_rounds_half_up_after_conversion(spark):
    m = master(spark, [row(1, "0.01", "0.00")])
    out = L.unified_ledger(m, registry(spark, [(1, False, False)]), rate=16.5, as_of=AS_OF).first()
    assert out["remaining_balance"] == D("0.17")


def test_duplicate_registry_match_fails_the_query(spark):
    m = master(spark, [row(1, "100.00", "0.00")])
    r = registry(spark, [(1, True, False), (1, True, False)])
    with pytest.raises(Exception, match="matches 2 risk registry rows"):
        L.unified_ledger(m, r, as_of=AS_OF).collect()


def test_unmatched_registry_repeats_pass_even_under_alert_filters(spark):
    m = master(spark, [row(1, "100.00", "0.00")])
    r = registry(spark, [(1, True, False), (9, True, False), (9, False, True)])
    ledger = L.unified_ledger(m, r, as_of=AS_OF)
    assert ledger.count() == 1
    # A null-rejecting filter must not move the guard onto registry-only rows.
    assert L.critical_accounts(ledger).count() == 1
    guard = L.registry_join_guard(m, r)
    assert guard.count() == 0


def test_null_ids_match_nothing(spark):
    m = master(spark, [(None, "x", dt.date(2026, 1, 1), D("10.00"), D("0.00"), D("1.00"))])
    r = registry(spark, [(None, True, True)])
    out = L.unified_ledger(m, r, as_of=AS_OF).first()
    assert out["is_blacklisted"] is None
    assert L.merge_registry(m, r).first()["is_blacklisted"] is None


def test_registry_join_guard_counts_both_sides(spark):
    m = master(spark, [row(1, "1.00", "0.00"), row(1, "1.00", "0.00"), row(2, "1.00", "0.00")])
    r = registry(spark, [(1, True, False), (1, True, False), (1, False, False), (3, True, True), (3, True, True)])
    rows = L.registry_join_guard(m, r).collect()
    assert [(x["debtor_id"], x["registry_rows"], x["ledger_rows"]) for x in rows] == [(1, 3, 2)]


LEDGER_DERIVED = (
    "unified_ledger", "critical_accounts", "settled_accounts", "restate_ledger_currency", "notification_queue",
    "email_drafts", "sms_drafts", "monthly_pnl", "balance_histogram", "risk_matrix_cells", "portfolio_kpis",
    "quick_insights", "tier_breakdown", "alert_feed", "top_balances", "critical_exposure", "profit_verdict",
    "portfolio_stats", "portfolio_summary", "account_lookup", "browse_accounts", "format_accounts",
    "approx_balance_quantiles", "flagged_above_balance", "tier_balance_total", "ledger_aging_buckets",
)


@pytest.mark.parametrize("name", LEDGER_DERIVED)
def test_guard_fails_every_ledger_query_on_odd_tables(spark, odd_dir, name):
    from duebook.plans import ledger_jobs

    assert ledger_jobs.registry_join_guard(spark, odd_dir).count() > 0
    with pytest.raises(Exception, match="risk registry rows"):
        getattr(ledger_jobs, name)(spark, odd_dir).write.format("noop").mode("overwrite").save()


def test_latest_versions_keeps_newest_even_with_nulls(spark):
    ts1 = dt.datetime(2026, 1, 1, 0, 0)
    ts2 = dt.datetime(2026, 2, 1, 0, 0)
    rows = [
        (1, "a", dt.date(2025, 1, 1), D("10.00"), D("5.00"), D("1.00"), ts1),
        (1, "a", dt.date(2025, 1, 1), D("10.00"), None, D("1.00"), ts2),
        (1, "a", dt.date(2025, 1, 1), D("10.00"), None, D("1.00"), ts2),
        (2, "b", dt.date(2025, 1, 1), D("10.00"), D("1.00"), D("1.00"), ts1),
    ]
    from duebook.schemas import DEBTOR_LEDGER_SCHEMA

    df = spark.createDataFrame(rows, DEBTOR_LEDGER_SCHEMA)
    out = by_id(L.latest_versions(df))
    assert len(out) == 2
    assert out[1]["amount_paid"] is None and out[1]["received_at"] == ts2


def test_restate_does_not_retier(spark):
    m = master(spark, [row(1, "6000.00", "0.00")])
    ledger = L.unified_ledger(m, registry(spark, [(1, False, True)]), as_of=AS_OF)
    restated = L.restate_currency(ledger, 16.5).first()
    assert restated["risk_tier"] == "Severe"
    assert restated["remaining_balance"] == D("99000.000")
    assert restated["net_profit"] == D("-165.000")


def test_guard_stays_on_the_join_in_the_plan(spark):
    m = master(spark, [row(1, "100.00", "0.00")])
    r = registry(spark, [(1, True, False)])
    plan = L.critical_accounts(L.unified_ledger(m, r, as_of=AS_OF))._jdf.queryExecution().optimizedPlan().toString()
    assert "raise_error" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_a_hot_debtor_is_split_across_tasks(spark):
    """A debtor holding a third of the ledger: adaptive execution splits its join partition."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.shuffle.partitions": "16",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        n = 600_000
        m = spark.range(n).select(
            F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 20000).alias("debtor_id"),
            F.lit("made-up name for the test").alias("debtor_name"),
            F.lit(dt.date(2026, 1, 1)).alias("billing_month"),
            F.lit(100).cast("decimal(18,2)").alias("original_debt"),
            (F.col("id") % 50).cast("decimal(18,2)").alias("amount_paid"),
            F.lit(1).cast("decimal(18,2)").alias("cost_to_acquire"),
        )
        r = spark.range(20000).select(
            F.col("id").alias("debtor_id"), (F.col("id") % 7 == 0).alias("is_blacklisted"), F.lit(False).alias("has_external_debts")
        )
        ledger = L.unified_ledger(m, r, as_of=AS_OF)
        rows = ledger.collect()
        assert len(rows) == n
        plan = ledger._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in plan
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
