"""Portfolio reports, notices and SQL access on small hand-built ledgers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from duebook.operators import portfolio as P
from duebook.schemas import UNIFIED_LEDGER_COLUMNS

D = Decimal
LEDGER_DDL = (
    "debtor_id long, debtor_name string, billing_month date, original_debt decimal(18,2), "
    "amount_paid decimal(18,2), cost_to_acquire decimal(18,2), is_blacklisted boolean, "
    "has_external_debts boolean, remaining_balance decimal(18,2), net_profit decimal(18,2), "
    "days_past_due int, critical_alert boolean, risk_tier string"
)


def ledger(spark, rows):
    full = []
    for r in rows:
        base = dict(debtor_id=1, debtor_name="n", billing_month=dt.date(2026, 1, 1), original_debt=D("100.00"),
                    amount_paid=D("0.00"), cost_to_acquire=D("1.00"), is_blacklisted=False,
                    has_external_debts=False, remaining_balance=D("100.00"), net_profit=D("-1.00"),
                    days_past_due=10, critical_alert=False, risk_tier="Watch")
        base.update(r)
        full.append(tuple(base[c] for c in UNIFIED_LEDGER_COLUMNS))
    return spark.createDataFrame(full, LEDGER_DDL)


def test_empty_ledger_reports(spark):
    empty = ledger(spark, [])
    kpis = P.portfolio_kpis(empty).first()
    assert (kpis["accounts"], kpis["alerts"], kpis["total_outstanding"], kpis["total_net_profit"]) == (0, 0, 0, 0)
    assert P.alert_feed(empty).count() == 0
    insight = P.quick_insights(empty).first()
    assert insight["top_tier"] is None and insight["insight"] == "No risk-tier information available"
    summary = {r["scope"]: r for r in P.portfolio_summary(empty).collect()}
    assert summary["all"]["accounts"] == 0 and summary["flagged"]["tier_counts"] == ""
    assert P.portfolio_stats(empty).first()["mean_balance"] is None


def test_month_totalling_zero_is_profit(spark):
    df = ledger(spark, [dict(net_profit=D("5.00")), dict(net_profit=D("-5.00")),
                        dict(billing_month=dt.date(2026, 1, 15), net_profit=None)])
    out = {r["billing_month"]: r for r in P.monthly_pnl(df).collect()}
    assert out[dt.date(2026, 1, 1)]["result"] == "Profit" and out[dt.date(2026, 1, 1)]["total_net_profit"] == 0
    assert out[dt.date(2026, 1, 15)]["total_net_profit"] == 0


def test_top_k_ties_go_to_lower_id_and_nulls_last(spark):
    df = ledger(spark, [dict(debtor_id=i, remaining_balance=D("50.00")) for i in (5, 3, 9)]
                + [dict(debtor_id=1, remaining_balance=None), dict(debtor_id=2, remaining_balance=D("60.00"))])
    top = [(r["position"], r["debtor_id"]) for r in P.top_balances(df, 4).orderBy("position").collect()]
    assert top == [(1, 2), (2, 3), (3, 5), (4, 9)]


def test_alert_feed_descriptions(spark):
    df = ledger(spark, [
        dict(debtor_id=1, critical_alert=True, days_past_due=-20, risk_tier="Critical"),
        dict(debtor_id=2, critical_alert=True, days_past_due=40, risk_tier="Critical"),
        dict(debtor_id=3, critical_alert=None, days_past_due=99),
    ])
    rows = P.alert_feed(df).orderBy("position").collect()
    assert [r["debtor_id"] for r in rows] == [2, 1]
    assert rows[0]["description"] == "Payment overdue by 40 days"
    assert rows[1]["description"] == "Critical account requires review"


def test_histogram_single_bin_and_counts(spark):
    same = ledger(spark, [dict(debtor_id=i) for i in range(5)])
    bins = P.balance_histogram(same).collect()
    assert [(b["bin"], b["n"]) for b in bins] == [(0, 5)]
    spread = ledger(spark, [dict(debtor_id=i, remaining_balance=D(str(i * 10))) for i in range(30)]
                    + [dict(debtor_id=99, remaining_balance=None)])
    rows = P.balance_histogram(spread).collect()
    assert sum(r["n"] for r in rows) == 30
    assert min(r["bin"] for r in rows) == 0 and max(r["bin"] for r in rows) == 29


def test_quick_insights_tie_goes_to_first_name(spark):
    df = ledger(spark, [dict(risk_tier="Watch"), dict(risk_tier="Clear")])
    assert P.quick_insights(df).first()["top_tier"] == "Clear"


def test_format_accounts_texts(spark):
    df = ledger(spark, [dict(original_debt=D("10000000.00"), net_profit=D("-1234.50"), remaining_balance=None,
                             is_blacklisted=None, risk_tier="Severe")])
    r = P.format_accounts(df).first()
    assert r["original_debt_text"] == "R10,000,000.00"
    assert r["net_profit_text"] == "-R1,234.50"
    assert r["remaining_balance_text"] == "NA"
    assert r["blacklisted_text"] == "NA" and r["tier_text"] == "SEVERE" and r["highlight"] is True


def test_browse_pages_and_search(spark):
    # Made-up debtor names for the test.
    df = ledger(spark, [dict(debtor_id=i, debtor_name=f"Müller {i}", remaining_balance=D(str(i))) for i in range(1, 26)]
                + [dict(debtor_id=100, debtor_name="Other")])
    page = P.browse_accounts(df, "MÜLLER", page=1, page_size=10).orderBy("position").collect()
    assert [r["debtor_id"] for r in page] == list(range(15, 5, -1))
    assert [r["position"] for r in page] == list(range(11, 21))
    assert P.browse_accounts(df, "", page=0).count() == 10
    assert P.browse_accounts(df, "müller", page=5).count() == 0


def test_sql_questions_on_the_view(spark):
    df = ledger(spark, [dict(debtor_id=1, critical_alert=True, remaining_balance=D("6000.00"), risk_tier="Severe"),
                        dict(debtor_id=2, critical_alert=True, remaining_balance=D("4000.00"), risk_tier="Critical")])
    view = P.register_ledger_view(df, "ledger_test_view")
    assert [r["debtor_id"] for r in P.flagged_above_balance(spark, view, 5000).collect()] == [1]
    severe = P.tier_balance_total(spark, view, "Severe").first()
    assert severe["n"] == 1 and severe["total_balance"] == D("6000.00")


def test_quantiles_pick_data_values_near_the_rank(spark):
    df = ledger(spark, [dict(debtor_id=i, remaining_balance=D(str(i)), risk_tier="Watch") for i in range(1, 1001)])
    rows = {r["q"]: r for r in P.approx_balance_quantiles(df).collect()}
    for q, r in rows.items():
        rank = int(r["value"])
        assert r["n"] == 1000
        assert abs(rank - -(-q * 1000 // 1)) <= 10
