"""CSV deliveries, models on a user's own sources, scoring with a saved model, and figures read from successive records."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from duebook.__main__ import main
from duebook.operators import ledger as L
from duebook.operators import model as M
from duebook.operators import movements
from duebook.plans import ledger_jobs, modelling_jobs
from duebook.schemas import DEBTOR_LEDGER_SCHEMA, INVOICE_DELAYS_SCHEMA, MASTER_LEDGER_CONTRACT
from duebook.sources import ContractError, csv_sink, read_delivered_csv
from duebook.sources.workspace import current_table

HEADER = "note,amount_paid,debtor_id,debtor_name,billing_month,original_debt,cost_to_acquire\n"


def _read(spark, path):
    return read_delivered_csv(spark, str(path), DEBTOR_LEDGER_SCHEMA, MASTER_LEDGER_CONTRACT)


def test_delivered_csv_finds_columns_by_name_and_keeps_text(spark, tmp_path):
    # Made-up ledger lines for the test, in two files.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        HEADER + 'x,NA,1,"\t Ann ""A"", Ltd\nBranch 2 ",2026-01-01, 10.50 ,\n', encoding="utf-8"
    )
    (tmp_path / "in" / "b.csv").write_text(HEADER + 'x,-3,2,"NA",,1,"  "\nx,,3,NAN,2026-02-28,7.25,0\n', encoding="utf-8")
    read = _read(spark, tmp_path / "in")
    expected = {
        (1, 'Ann "A", Ltd\nBranch 2', dt.date(2026, 1, 1), Decimal("10.50"), None, None),
        (2, None, None, Decimal("1.00"), Decimal("-3.00"), None),
        (3, "NAN", dt.date(2026, 2, 28), Decimal("7.25"), None, Decimal("0.00")),
    }
    assert set(map(tuple, read.collect())) == expected
    csv_sink(read, str(tmp_path / "out"))
    assert set(map(tuple, _read(spark, tmp_path / "out").collect())) == expected


def test_delivered_csv_names_every_column_that_breaks_the_contract(spark, tmp_path):
    # Made-up, deliberately broken deliveries.
    short = tmp_path / "short.csv"
    short.write_text("debtor_id,debtor_name,original_debt,amount_paid\n1,A,x,1\n")
    with pytest.raises(ContractError, match="missing required columns: billing_month, cost_to_acquire"):
        _read(spark, short)
    wrong = tmp_path / "wrong.csv"
    wrong.write_text(HEADER + "x,1,1,A,2026-01,12 EUR,1\nx,1,2,B,2026-01-01,1,1\n")
    with pytest.raises(ContractError, match=r"billing_month \(1 cells\), original_debt \(1 cells\)$"):
        _read(spark, wrong)


def test_command_line_runs_the_ledger_on_csv(spark, sf_small, tmp_path, capsys):
    for name in ("debtor_ledger", "risk_registry"):
        csv_sink(spark.read.parquet(f"{sf_small}/{name}.parquet"), str(tmp_path / "in" / f"{name}.csv"))
    out = str(tmp_path / "out")
    main(["ledger-run", "--tables", str(tmp_path / "in"), "--out", out, "--rate", "1", "--as-of", "2027-01-01",
          "--input-format", "csv"])
    money = ["debtor_id", "original_debt", "remaining_balance", "critical_alert", "risk_tier"]
    got, want = current_table(spark, f"{out}/unified_ledger").select(money), ledger_jobs.unified_ledger(spark, sf_small).select(money)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_command_line_trains_on_named_sources_and_scores_with_the_saved_model(spark, sf_small, tmp_path, capsys):
    loans = {"source": "loans", "table": "bank_loans", "record_id": "customer_id", "balance": "outstanding_balance",
             "label_column": "loan_status", "label": "value_in", "paid_values": ["Closed"],
             "ratio_denominator": "loan_amount"}
    sources, out = tmp_path / "sources.json", str(tmp_path / "model")
    sources.write_text(json.dumps([loans, loans | {"source": "lost", "balance": "no_such_column"}]))
    with pytest.warns(UserWarning, match="lost.*no_such_column"):
        main(["train", "--tables", sf_small, "--out", out, "--sources", str(sources)])
    counts = current_table(spark, f"{out}/classification").collect()
    assert {r["split"] for r in counts} == {"validation", "test"}
    for r in counts:
        assert r["n_split"] == sum(r[c] for c in r.asDict() if c not in ("split", "n_split")) > 0

    scores = str(tmp_path / "scores")
    main(["score", "--tables", sf_small, "--out", scores, "--model", f"{out}/repayment_model", "--as-of", "2027-01-01"])
    model = M.RepaymentModel.load(spark, f"{out}/repayment_model")
    scored = current_table(spark, scores)
    assert scored.count() == spark.read.parquet(f"{sf_small}/new_accounts.parquet").count()
    off = scored.where(F.abs(F.col("predicted_payment_probability") - model.probability()) > 1e-12)
    assert off.isEmpty()


def test_scoring_fails_without_a_model_or_with_a_broken_batch_and_keeps_earlier_scores(spark, sf_small, tmp_path):
    model, scores = str(tmp_path / "model"), str(tmp_path / "scores")
    with pytest.raises(Exception, match="model"):
        modelling_jobs.run_scoring(spark, sf_small, model, scores)
    M.FIXED_SCORING_MODEL.save(spark, model)
    before = modelling_jobs.run_scoring(spark, sf_small, model, scores).count()
    batch = spark.read.parquet(f"{sf_small}/new_accounts.parquet").drop("amount_paid", "debtor_name")
    batch.write.parquet(str(tmp_path / "new_accounts.parquet"))
    with pytest.raises(ContractError, match="debtor_name, amount_paid"):
        modelling_jobs.run_scoring(spark, str(tmp_path), model, scores)
    assert current_table(spark, scores).count() == before


def test_cash_collected_follows_an_account_across_days_and_repeats(spark):
    def row(debtor, paid, *moment):
        paid = None if paid is None else Decimal(paid)
        return (debtor, "A", None, Decimal(100), paid, None, dt.datetime(*moment, tzinfo=dt.timezone.utc))

    rows = [
        row(1, 10, 2026, 1, 5, 8), row(1, 25, 2026, 1, 5, 9), row(1, 25, 2026, 1, 5, 9), row(1, None, 2026, 1, 20),
        row(1, 40, 2026, 1, 31, 23, 59), row(1, 38, 2026, 2, 1), row(2, 7, 2026, 3, 1), row(2, 7, 2026, 3, 2),
    ]
    got = movements.cash_collected_by_month(spark.createDataFrame(rows, DEBTOR_LEDGER_SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [
        (dt.date(2026, 1, 1), 2, Decimal("30.00"), 0, Decimal("0.00")),
        (dt.date(2026, 2, 1), 0, Decimal("0.00"), 1, Decimal("2.00")),
    ]


def test_payment_history_knows_only_what_was_due_before(spark):
    def row(invoice, dated, due, flag, customer=1):
        return (invoice, customer, dt.date(2026, 1, dated), due and dt.date(2026, 1, due), None, None, flag)

    rows = [
        row(1, 1, 5, 1), row(1, 1, 5, 1), row(2, 5, 9, 0), row(3, 6, 7, None), row(4, 10, 2, 1), row(5, 10, None, 1),
        row(6, 31, 31, 0), row(7, 31, 31, 0, customer=2),
    ]
    got = movements.invoice_payment_history(spark.createDataFrame(rows, INVOICE_DELAYS_SCHEMA)).collect()
    # Invoice 4 fell due before its own date: it is in the history of later invoices and of number 2, not in its own.
    assert {r["invoice_id"]: (r["prior_due"], r["prior_late"], r["late_share"]) for r in got} == {
        1: (0, 0, None), 2: (1, 1, 1.0), 3: (2, 2, 1.0), 4: (2, 1, 0.5), 5: (3, 2, 2 / 3), 6: (3, 2, 2 / 3), 7: (0, 0, None)
    }


def test_coverage_counts_each_debtor_once_and_sees_missing_flags_as_different(spark):
    moment = dt.datetime(2026, 1, 1)
    ledger = [(d, "A", None, Decimal(9), Decimal(4), None, moment) for d in (1, 1, 2)]
    registry = [(1, True, None), (1, True, None), (3, None, False), (3, True, False), (4, None, None), (4, None, None)]
    got = L.registry_coverage(
        spark.createDataFrame(ledger, DEBTOR_LEDGER_SCHEMA),
        spark.createDataFrame(registry, "debtor_id long, is_blacklisted boolean, has_external_debts boolean"),
    )
    assert set(map(tuple, got.collect())) == {
        ("both", 1, Decimal("5.00"), 0), ("ledger only", 1, Decimal("5.00"), 0), ("registry only", 2, Decimal("0.00"), 1)
    }


def test_a_source_with_one_label_has_no_estimates(spark):
    rows = spark.createDataFrame([("a", 1, 2.0), ("a", 1, 3.0), ("a", None, 4.0)], "source string, outcome_repaid int, balance_amount double")
    table, models = M.fit_and_rate(rows, "source", {"a": ["balance_amount"], "b": ["balance_amount"]})
    assert models == {"a": None, "b": None}
    assert set(map(tuple, table.where("source = 'a'").collect())) == {
        ("a", "intercept", None, 2, 1, None), ("a", "balance_amount", None, 2, 1, None)
    }
