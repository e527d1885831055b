"""Grouped fits, backtests, drift, month ends, the summary cube, table runs and outside SQL, against brute force."""

from __future__ import annotations

import bisect
import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from duebook.functions.running import running_totals
from duebook.operators import backtests as B
from duebook.operators import model as M
from duebook.operators import portfolio as P
from duebook.operators.movements import month_end_book
from duebook.operators.sql_requests import refusal, run_requests
from duebook.plans import ledger_jobs
from duebook.schemas import DEBTOR_LEDGER_SCHEMA, INVOICE_DELAYS_SCHEMA
from duebook.sources.workspace import current_table, publish, replace_table

D = Decimal


def test_running_totals_equal_a_plain_sum(spark):
    rng = random.Random(1)
    values = sorted(rng.sample(range(-10_000, 10_000), 3000))
    rows = [(v, rng.randrange(5)) for v in values]
    found = running_totals(spark.createDataFrame(rows, "v long, n long").repartition(4), "v", ["n"], buckets=50).collect()
    total, want = 0, {}
    for v, n in rows:
        total += n
        want[v] = total
    assert {r["v"]: r["n_to_here"] for r in found} == want


def test_grouped_fits_equal_single_fits(spark):
    rng = random.Random(2)
    rows = []
    for group, slope in (("a", 0.8), ("b", -1.5)):
        for _ in range(600):
            x, money = rng.gauss(3, 2), rng.uniform(1e5, 1e6)
            chance = 1 / (1 + 2.718281828 ** -(slope * (x - 3) + money / 1e6))
            rows.append((group, int(rng.random() < chance), x if rng.random() > 0.02 else None, money, 1.0))
    rows += [("one outcome", 1, float(i), 1.0, 1.0) for i in range(5)]
    df = spark.createDataFrame(rows, f"g string, {M.LABEL} int, x double, money double, same double")
    fits = M.fit_by_group(df, "g", ["x", "money", "same"])
    assert fits["one outcome"].model is None and fits["one outcome"].rows_used == 5
    for group in "ab":
        single = M.fit_repayment_model(df.where(F.col("g") == group), ["x", "money", "same"])
        assert (fits[group].rows_used, fits[group].rows_dropped) == (single.rows_used, single.rows_dropped)
        got, want = fits[group].model.estimates(), single.model.estimates()
        assert got.pop("same") is None and want.pop("same") is None
        assert got == pytest.approx(want, rel=1e-5)


def test_backtest_trains_only_on_what_was_known(spark):
    rng, rows = random.Random(3), []
    for i in range(900):
        dated = dt.date(2023, 1, 1) + dt.timedelta(days=rng.randrange(1000))
        customer, term = rng.randrange(6), rng.choice([30, 60])
        late = int(rng.random() < (0.8 if customer < 3 else 0.2))
        rows.append((i, customer, dated, dated + dt.timedelta(days=term), D(rng.randrange(1, 900)), None, late))
    df = spark.createDataFrame(rows + rows[:50], INVOICE_DELAYS_SCHEMA)
    found = {r["test_year"]: r for r in B.late_payment_backtest(df, (2023, 2024, 2025, 2026)).collect()}

    def history(row):
        seen = [r[6] for r in rows if r[1] == row[1] and r[3] < row[2] and r[0] != row[0]]
        return bool(seen)

    usable = [r for r in rows if history(r)]
    for year, r in found.items():
        start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
        assert r["n_train"] == sum(max(x[2], x[3]) < start for x in usable)
        assert r["n_test"] == sum(start <= x[2] < end for x in usable)
    assert found[2023]["auc"] is None and found[2023]["accuracy"] is None and found[2023]["majority_share"] is not None
    assert found[2025]["auc"] > 0.7 and found[2025]["accuracy"] > 0.7
    assert (found[2026]["n_test"], found[2026]["majority_share"]) == (0, None)


def test_ranking_gain_equals_brute_force(spark):
    rng = random.Random(4)
    rows = [(D(rng.choice([100, 250, 400, rng.randrange(1, 900)])), rng.choice([0.1, 0.5, 0.9]), rng.randrange(2)) for _ in range(437)]
    odd = [(D(-5), 0.5, 1), (None, 0.5, 1), (D(9), None, 1), (D(9), 0.5, None)]
    df = spark.createDataFrame(rows + odd, f"balance_amount decimal(18,2), {M.PROBABILITY} double, {M.LABEL} int")
    found = sorted(B.recovery_ranking_gain(df).collect())

    def tenths(worth):
        values = sorted(worth(r) for r in rows)
        return [1 + 10 * (len(values) - bisect.bisect_right(values, worth(r))) // len(values) for r in rows]

    total = sum(r[0] for r in rows if r[2])
    expected, balance = tenths(lambda r: round(float(r[0]) * r[1] + 1e-9, 2)), tenths(lambda r: r[0])
    for k, r in enumerate(found, 1):
        assert r["n_rows"] == expected.count(k)
        assert r["captured_share"] == pytest.approx(float(sum(x[0] for x, t in zip(rows, expected, strict=True) if x[2] and t <= k) / total))
        assert r["captured_by_balance"] == pytest.approx(float(sum(x[0] for x, t in zip(rows, balance, strict=True) if x[2] and t <= k) / total))
    nothing = B.recovery_ranking_gain(df.limit(0)).collect()
    assert len(nothing) == 10 and all(r["captured_share"] is None and r["n_rows"] == 0 for r in nothing)


def test_drift_equals_brute_force(spark):
    rng = random.Random(5)
    old, new = [rng.randrange(100) for _ in range(300)], [rng.randrange(40, 130) for _ in range(200)]
    frame = lambda values: spark.createDataFrame([(v, 1.0) for v in values] + [(None, None)], "balance_amount long, debt_ratio double")
    found = {r["feature"]: r for r in B.batch_drift(frame(old), frame(new)).collect()}
    apart = max(abs(sum(v <= x for v in old) / 300 - sum(v <= x for v in new) / 200) for x in range(-1, 140))
    assert found["balance_amount"]["distance"] == pytest.approx(apart)
    assert found["balance_amount"]["outside_share"] == pytest.approx(sum(v < min(old) or v > max(old) for v in new) / 200)
    assert tuple(found["debt_ratio"])[1:] == (300, 200, 0.0, 0.0)
    empty = B.batch_drift(frame(old), frame([])).first()
    assert (empty["n_batch"], empty["distance"], empty["outside_share"]) == (0, None, None)


def test_month_ends_follow_each_accounts_newest_record(spark):
    rng, rows = random.Random(6), []
    for _ in range(300):
        at = dt.datetime(2025, rng.choice([1, 2, 3, 7, 8]), rng.randrange(1, 28), rng.randrange(24), rng.randrange(60), tzinfo=dt.timezone.utc)
        owed = rng.choice([None, D(100), D(50)])
        rows.append((rng.randrange(60), "A", None, owed, D(rng.choice([0, 50, 70])), None, at))
    newest = {(r[0], r[6]): r for r in rows}
    rows = list(newest.values())
    found = month_end_book(spark.createDataFrame(rows + rows[:9], DEBTOR_LEDGER_SCHEMA)).orderBy("month").collect()
    assert [r["month"].month for r in found] == list(range(1, 9))
    for r in found:
        known = {}
        for row in sorted((x for x in rows if x[6].month <= r["month"].month), key=lambda x: x[6]):
            known[row[0]] = row
        balances = [x[3] - x[4] for x in known.values() if x[3] is not None]
        first = {d: min(x[6].month for x in rows if x[0] == d) for d in known}
        assert tuple(r)[1:] == (
            len(known), sum(m == r["month"].month for m in first.values()), sum(b > 0 for b in balances),
            sum(b for b in balances if b > 0), -sum(b for b in balances if b < 0),
        )
    assert month_end_book(spark.createDataFrame([], DEBTOR_LEDGER_SCHEMA)).count() == 0


def test_reports_from_the_stored_cube_equal_those_from_the_ledger(spark, sf_small, tmp_path):
    ledger = ledger_jobs.unified_ledger(spark, sf_small).persist()
    cube = replace_table(P.portfolio_cube(ledger), str(tmp_path / "cube"))
    reports = [P.portfolio_kpis, P.quick_insights, P.tier_breakdown, P.monthly_pnl, P.critical_exposure, P.profit_verdict,
               P.portfolio_stats, P.portfolio_summary]
    for report in reports:
        want, got = report(ledger), report(cube)
        assert got.schema.simpleString() == want.schema.simpleString()
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())), report.__name__
    ledger.unpersist()


def test_a_stopped_run_leaves_the_earlier_table(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        current_table(spark, path)
    replace_table(spark.range(3), path)

    def stopped(folder):
        spark.range(9).write.parquet(folder)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        publish(spark, path, stopped)
    assert current_table(spark, path).count() == 3
    for n in range(12):
        replace_table(spark.range(n), path)
    assert current_table(spark, path).count() == 11


def test_outside_sql_only_reads_the_ledger(spark):
    ledger = spark.createDataFrame([(1, D(9)), (2, D(5))], "debtor_id long, remaining_balance decimal(18,2)")
    spark.range(2).createOrReplaceTempView("private_table")
    allowed = [
        "SELECT * FROM ledger WHERE remaining_balance > 5", "select count(*) from LEDGER", "SELECT 1 AS one",
        "WITH a AS (SELECT debtor_id FROM ledger) SELECT DISTINCT debtor_id FROM a",
        "SELECT debtor_id, '; DROP TABLE ledger' AS note FROM ledger -- all of them",
        "SELECT * FROM ledger l WHERE EXISTS (SELECT 1 FROM ledger m WHERE m.debtor_id > l.debtor_id)",
    ]
    refused = [
        "SELECT * FROM ledger JOIN private_table", "SELECT (SELECT max(id) FROM private_table) FROM ledger",
        "SELECT (WITH private_table AS (SELECT 1) SELECT * FROM private_table), id FROM private_table",
        "SELECT '\n== Analyzed Logical Plan ==\nCTE [private_table]', id FROM private_table",
        "SELECT * FROM parquet.`/tmp/x`", "SELECT * FROM IDENTIFIER('private' || '_table')", "CREATE TABLE copied AS SELECT * FROM ledger",
        "SELECT * FROM ledger; DROP TABLE ledger", "DROP VIEW ledger", "SHOW TABLES", "REFRESH ledger", "SET x = 1", "",
        "SELECT 1) CROSS JOIN (SELECT 2", "SELECT java_method('java.lang.System', 'lineSeparator')", "SELECT * FROM range(3)",
        "CACHE TABLE ledger", "INSERT INTO private_table SELECT * FROM ledger", "FROM ledger INSERT INTO private_table SELECT debtor_id",
    ]
    report, results = run_requests(spark, ledger, [*allowed, *refused, "SELECT no_such_column FROM ledger", "SELECT raise_error('x') FROM ledger", allowed[0]])
    assert [r[1] for r in report] == ["ran"] * len(allowed) + ["refused"] * len(refused) + ["failed", "failed", "ran"]
    assert [r[2] for r in report[: len(allowed)]] == [1, 1, 1, 2, 2, 1]
    assert results[1].first()["debtor_id"] == 1 and all(r[3] for r in report if r[1] != "ran")
    assert refusal(spark, "SELECT * FROM private_table") == "it reads private_table"
