"""Source mappings, combination, quality checks and the exact split."""

from __future__ import annotations

import warnings
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from duebook.operators import training as TR
from duebook.schemas import MODELING_SCHEMA

D = Decimal


def test_collections_labels_ratio_and_flag(spark):
    df = spark.createDataFrame(
        [
            ("a", D("50.00"), D("0.00"), " high ", 3, None),
            ("b", D("50.00"), None, "HIGH", 3, "paid"),
            ("c", D("50.00"), D("200.00"), "Critical", None, "Paid"),
            ("d", None, D("10.00"), None, 1, " Paid"),
        ],
        "customer_id string, outstanding_amount decimal(18,2), loan_amount decimal(18,2), risk_level string, "
        "days_past_due int, payment_status string",
    )
    out = {r["record_id"]: r for r in TR.standardize_collections(df).collect()}
    assert out["a"]["outcome_repaid"] == 0 and out["a"]["debt_ratio"] == 50.0 and out["a"]["risk_flag"] == 0
    assert out["b"]["outcome_repaid"] == 0 and out["b"]["debt_ratio"] is None and out["b"]["risk_flag"] == 1
    assert out["c"]["outcome_repaid"] == 1 and out["c"]["debt_ratio"] == 0.25 and out["c"]["risk_flag"] == 1
    assert out["d"]["outcome_repaid"] == 0 and out["d"]["risk_flag"] == 0
    absent = TR.standardize_collections(df.drop("payment_status"))
    assert absent.where(F.col("outcome_repaid").isNotNull()).count() == 0


def test_bank_and_invoice_labels(spark):
    bank = spark.createDataFrame(
        [(1, D("100.00"), D("0.00"), "Level 0", 1), (2, D("100.00"), None, "Level 0", 1), (3, D("1.00"), D("5.00"), None, None)],
        "id long, expected_recovery_amount decimal(18,2), actual_recovery_amount decimal(18,2), recovery_strategy string, age int",
    )
    labels = {r["record_id"]: r["outcome_repaid"] for r in TR.standardize_bank_debt(bank).collect()}
    assert labels == {"1": 0, "2": None, "3": 1}
    inv = spark.createDataFrame(
        [(1, 7, D("10.00"), 0), (2, 7, D("10.00"), 1), (3, 8, D("10.00"), None), (4, 8, D("10.00"), 2)],
        "invoice_id long, cust_num long, amount decimal(18,2), delay_flag int",
    )
    got = Counter((r["record_id"], r["outcome_repaid"]) for r in TR.standardize_invoice_delay(inv).collect())
    assert got == Counter([("7", 1), ("7", 0), ("8", None), ("8", 0)])


def test_combine_skips_a_failing_source_and_types_an_empty_result(spark):
    good = spark.createDataFrame([(1, D("1.00"), D("1.00"), "Level 0", 1)],
                                 "id long, expected_recovery_amount decimal(18,2), actual_recovery_amount decimal(18,2), "
                                 "recovery_strategy string, age int")
    bad = spark.createDataFrame([(1,)], "cust_num long")
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        out = TR.combine_sources(spark, [("bank_debt", lambda: TR.standardize_bank_debt(good)),
                                         ("invoice_delay", lambda: TR.standardize_invoice_delay(bad))])
    assert out.count() == 1
    assert any("invoice_delay" in str(w.message) for w in caught)
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        empty = TR.combine_sources(spark, [("invoice_delay", lambda: TR.standardize_invoice_delay(bad))])
    assert empty.count() == 0 and empty.schema == MODELING_SCHEMA


def modeling(spark, rows):
    return spark.createDataFrame(rows, MODELING_SCHEMA)


def _rows(n, repeat_last=0):
    rows = [("s", str(i % 37), i % 2, D(f"{i}.00"), float(i % 5), None, None) for i in range(n)]
    rows += [("hot", "h", 1, D("1.00"), 1.0, None, None)] * repeat_last
    return rows
