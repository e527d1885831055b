"""Files taken in as they arrive, deliveries with different headers, and paging through accounts."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from duebook.__main__ import main
from duebook.operators import portfolio as P
from duebook.schemas import DEBTOR_LEDGER_SCHEMA, MASTER_LEDGER_CONTRACT, UNIFIED_LEDGER_COLUMNS
from duebook.sources import ContractError, csv_sink, read_delivered_csv
from duebook.sources.tables import load_validated
from duebook.streaming.file_intake import LedgerFileIntake
from duebook.streaming.ledger_stream import LedgerUpsert, persisted_registry

D = Decimal
HEADER = "debtor_id,debtor_name,billing_month,original_debt,amount_paid,cost_to_acquire,received_at\n"


def test_broken_files_are_set_aside_and_named(spark, tmp_path):
    # Made-up ledger files for the test; two of them are broken, and the empty one is no delivery.
    files = {
        "a.csv": HEADER + "1,A,2026-01-01,10,1,1,2026-01-05T00:00:00Z\n1,A,2026-01-01,10,1,1,2026-01-05T00:00:00Z\n",
        "b c.csv": "received_at,amount_paid,debtor_id,debtor_name,billing_month,original_debt,cost_to_acquire,note\n"
        "2026-02-05T00:00:00Z,4,1,\"A, B\",2026-01-01,10,1,x\n",
        "short.csv": "debtor_id,debtor_name,received_at\n1,A,2026-03-05T00:00:00Z\n",
        "wrong.csv": HEADER + "1,A,unknown,12 EUR,4,1,2026-03-05T00:00:00Z\n2,B,2026-01-01,1,1,1,2026-03-05T00:00:00Z\n",
        "empty.csv": "",
        "headed.csv": HEADER,
    }
    (tmp_path / "in" / "sub").mkdir(parents=True)
    for name in ("a.csv", "wrong.csv", "short.csv"):
        (tmp_path / "in" / name).write_text(files[name])
    registry = persisted_registry(spark.createDataFrame([(1, True, False)], "debtor_id long, is_blacklisted boolean, has_external_debts boolean"))
    ledger = LedgerUpsert(spark, str(tmp_path / "table"), registry, as_of="2027-01-01")
    intake = LedgerFileIntake(spark, ledger, str(tmp_path / "intake"), files_at_once=2)
    intake.start(str(tmp_path / "in"), str(tmp_path / "checkpoint")).awaitTermination()
    assert [r["amount_paid"] for r in ledger.table().collect()] == [D(1)]
    for name in ("b c.csv", "empty.csv", "headed.csv"):
        (tmp_path / "in" / "sub" / name).write_text(files[name])
    again = LedgerFileIntake(spark, ledger, str(tmp_path / "intake"))
    again.start(str(tmp_path / "in"), str(tmp_path / "checkpoint")).awaitTermination()

    report = {os.path.basename(r["file"]): tuple(r)[1:] for r in again.report().collect()}
    missing = "amount_paid, billing_month, cost_to_acquire, original_debt"
    assert report == {
        "a.csv": (2, True, None), "b%20c.csv": (1, True, None), "headed.csv": (0, True, None),
        "short.csv": (1, False, missing), "wrong.csv": (2, False, "billing_month, original_debt"),
    }
    assert [(r["debtor_name"], r["amount_paid"]) for r in ledger.table().collect()] == [("A, B", D(4))]
    kept = spark.read.parquet(str(tmp_path / "intake" / "rejected")).collect()
    assert {os.path.basename(r["file"]): r["content"].decode() for r in kept} == {n: files[n] for n in ("short.csv", "wrong.csv")}
    registry.unpersist()


def test_files_of_a_table_may_order_their_columns_differently(spark, tmp_path):
    # Made-up ledger lines for the test.
    (tmp_path / "one.csv").write_text("debtor_id,debtor_name,billing_month,original_debt,amount_paid,cost_to_acquire\n1,A,2026-01-01,9,2,1\n")
    (tmp_path / "two.csv").write_text("cost_to_acquire,amount_paid,x,original_debt,billing_month,debtor_name,debtor_id\n3,4,?,5,2026-02-01,B,2\n")
    rows = read_delivered_csv(spark, str(tmp_path), DEBTOR_LEDGER_SCHEMA, MASTER_LEDGER_CONTRACT).collect()
    assert sorted(map(tuple, rows)) == [
        (1, "A", dt.date(2026, 1, 1), D(9), D(2), D(1)), (2, "B", dt.date(2026, 2, 1), D(5), D(4), D(3)),
    ]


def test_a_number_is_no_billing_month(spark):
    rows = spark.createDataFrame([(1, "A", 2026, 1.0, 1.0, 1.0)], [name for name, _ in MASTER_LEDGER_CONTRACT])
    with pytest.raises(ContractError, match="billing_month .expected Date, got bigint"):
        load_validated(rows, MASTER_LEDGER_CONTRACT, "ledger")


def test_pages_follow_each_other_without_gaps_or_repeats(spark):
    rng = random.Random(8)
    rows = [(rng.choice([None, *range(9)]), rng.choice(["Ann", "ann B", "Cy", None]), rng.choice([None, D(5), D(7), D(rng.randrange(99))])) for _ in range(180)]
    rows += [(3, "Ann", D(7))] * 25  # one row repeated over several pages
    df = spark.createDataFrame(rows, "debtor_id long, debtor_name string, remaining_balance decimal(18,2)")
    ledger = df.selectExpr(*[c if c in df.columns else f"cast(null as string) as {c}" for c in UNIFIED_LEDGER_COLUMNS]).persist()
    found = [row for page in P.account_pages(ledger, "ANN", page_size=10) for row in page]
    want = P.browse_accounts(ledger, "ANN", page=0, page_size=500).orderBy("position").collect()
    assert [r["position"] for r in found] == list(range(1, len(want) + 1))
    assert [(r["debtor_id"], r["remaining_balance"]) for r in found] == [(r["debtor_id"], r["remaining_balance"]) for r in want]
    ledger.unpersist()


def test_command_line_answers_reports_and_trains_on_csv(spark, sf_small, tmp_path, capsys):
    main(["ask", "--tables", sf_small, "--as-of", "2027-01-01", "How many accounts?\n\"'; 答え"])
    assert "Accounts on the books: 1200." in capsys.readouterr().out
    tables = ("debtor_ledger", "risk_registry", "collection_accounts", "invoice_delays", "new_accounts", "bank_recoveries")
    for name in tables:
        csv_sink(spark.read.parquet(f"{sf_small}/{name}.parquet"), str(tmp_path / "in" / f"{name}.csv"))
    given, out = str(tmp_path / "in"), str(tmp_path / "out")
    main(["ledger-run", "--tables", given, "--out", out, "--rate", "1", "--as-of", "2027-01-01", "--input-format", "csv"])
    main(["report", "--out", out, "portfolio_kpis"])
    assert "'accounts': 1200" in capsys.readouterr().out
    main(["train", "--tables", given, "--out", out, "--as-of", "2027-01-01", "--input-format", "csv"])
    main(["score", "--tables", given, "--out", f"{out}/scores", "--model", f"{out}/repayment_model", "--input-format", "csv", "--format", "csv"])
    main(["strategy", "--tables", given, "--out", out, "--input-format", "csv"])
    printed = capsys.readouterr().out
    assert "'split': 'test'" in printed and "scores written" in printed and "'cutoff': 1000" in printed
