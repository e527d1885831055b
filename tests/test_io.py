"""CSV exchange, contracts on files, and the batch run's outputs."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from duebook.plans import ledger_jobs as LJ
from duebook.schemas import MASTER_LEDGER_CONTRACT, MASTER_LEDGER_SCHEMA
from duebook.sources import ContractError, csv_io, csv_scan, validate_schema
from duebook.sources.contracts import check_schema
from duebook.sources.workspace import current_path


def test_csv_scan_reads_na_and_trims(spark, tmp_path):
    path = tmp_path / "ledger.csv"
    # Made-up ledger lines for the test.
    path.write_text(
        "debtor_id,debtor_name,billing_month,original_debt,amount_paid,cost_to_acquire\n"
        "1, Ann ,2026-01-01,10.00,NA,1.00\n"
        "2,,2026-02-01, 20.50 ,5.00,\n"
    )
    df = csv_scan(spark, str(path), schema=MASTER_LEDGER_SCHEMA)
    rows = {r["debtor_id"]: r for r in df.collect()}
    assert rows[1]["debtor_name"] == "Ann" and rows[1]["amount_paid"] is None
    assert rows[2]["debtor_name"] is None and rows[2]["original_debt"] == Decimal("20.50")
    inferred = csv_scan(spark, str(path))
    validate_schema(inferred.withColumn("billing_month", inferred["billing_month"].cast("date")), MASTER_LEDGER_CONTRACT, "csv")


def test_headers_are_found_without_sorting_the_lines(spark, tmp_path, monkeypatch):
    for name, text in {"a": "x,y\n1,2\n", "b": "y,x\n2,1\n", "c": "x,y\n3,4\n"}.items():
        (tmp_path / f"{name}.csv").write_text(text)
    frame, plans = type(spark.range(1)), []
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or collect(df))
    groups = csv_io._by_header(spark, str(tmp_path))
    assert sorted([os.path.basename(file) for file in group] for group in groups) == [["a.csv", "c.csv"], ["b.csv"]]
    assert len(plans) == 1 and "SortAggregate" not in plans[0]


def test_contract_errors_name_columns(spark, sf_small):
    invoices = spark.read.parquet(os.path.join(sf_small, "invoice_delays.parquet"))
    with pytest.raises(ContractError) as err:
        validate_schema(invoices, MASTER_LEDGER_CONTRACT, "invoice_delays")
    for c in ("debtor_id", "debtor_name", "billing_month", "original_debt", "amount_paid", "cost_to_acquire"):
        assert c in str(err.value)
    ledger = spark.read.parquet(os.path.join(sf_small, "debtor_ledger.parquet"))
    bad = ledger.withColumn("billing_month", ledger["billing_month"].cast("string"))
    with pytest.raises(ContractError, match="billing_month \\(expected Date, got string\\)"):
        validate_schema(bad, MASTER_LEDGER_CONTRACT, "ledger")
    report = check_schema(ledger.schema, MASTER_LEDGER_CONTRACT)
    assert all(status == "ok" for *_, status in report)


def test_schema_report_statuses(spark, sf_small):
    rows = {(r["table_name"], r["column_name"]): r for r in LJ.validate_schema_report(spark, sf_small).collect()}
    assert rows[("debtor_ledger", "original_debt")]["status"] == "ok"
    assert rows[("debtor_ledger", "original_debt")]["actual_type"] == "decimal(18,2)"
    assert rows[("invoice_delays", "debtor_id")]["status"] == "missing"
    assert rows[("invoice_delays", "debtor_id")]["actual_type"] is None
    assert rows[("risk_registry", "is_blacklisted")]["status"] == "ok"
    assert len(rows) == 21


def test_batch_run_writes_every_output_and_reruns(spark, sf_small, tmp_path):
    out = str(tmp_path / "run")
    first = LJ.run_ledger_batch(spark, sf_small, out, rate=16.5, as_of="2027-01-01", fmt="csv")
    n = first.count()
    # A rerun replaces every output; read the second run's tables from here on.
    second = LJ.run_ledger_batch(spark, sf_small, out, rate=16.5, as_of="2027-01-01", fmt="csv")
    assert second.count() == n
    for name in ("unified_ledger", "rate_audit", "notification_queue", "monthly_pnl"):
        assert os.path.isdir(os.path.join(out, name))
    audit = csv_scan(spark, current_path(spark, os.path.join(out, "rate_audit"))).first()
    assert float(audit["exchange_rate_used"]) == 16.5
    queue = csv_scan(spark, current_path(spark, os.path.join(out, "notification_queue")), multi_line=True)
    assert queue.count() == second.where("critical_alert").count()


def test_month_partitioned_ledger_is_pruned_and_unchanged(spark, sf_small, tmp_path):
    plain = LJ.run_ledger_batch(spark, sf_small, str(tmp_path / "plain"), rate=1, as_of="2027-01-01")
    parted = LJ.run_ledger_batch(
        spark, sf_small, str(tmp_path / "parted"), rate=1, as_of="2027-01-01", partition_by_month=True
    )
    assert parted.columns == plain.columns
    assert sorted(map(tuple, parted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    one_month = parted.where("billing_month = DATE'2025-06-01'")
    plan = one_month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(billing_month" in plan or "PartitionFilters: [(billing_month" in plan
    assert one_month.count() == plain.where("billing_month = DATE'2025-06-01'").count()
