"""Recovery-strategy windows and verdicts; question ids, intents and contexts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from duebook.operators import questions as QS
from duebook.schemas import UNIFIED_LEDGER_COLUMNS

D = Decimal


def history(spark, rows):
    return spark.createDataFrame(
        [(str(i), D(b), None if a is None else D(a), 1.0, "x") for i, (b, a) in enumerate(rows)],
        "record_id string, balance_amount decimal(18,2), actual_recovery decimal(18,2), recovery_rate double, "
        "recovery_strategy string",
    )


def questions(spark, texts):
    return spark.createDataFrame(
        [(i, dt.datetime(2026, 1, 1), t) for i, t in enumerate(texts)], "question_id long, asked_at timestamp, question string"
    )


def test_debtor_id_extraction(spark):
    # Made-up questions for the test.
    texts = ["Tell me about Debtor_0002", "debtor 24 please", "debtor24", "debtor #24", "Debtor__24",
             "debtor  24", "DEBTOR_5 and debtor_6", "debtor #1 then debtor_7", "debtor_99999999999999999999",
             "debtor ２４", None, ""]
    got = [r["debtor_id"] for r in QS.extract_debtor_id(questions(spark, texts)).orderBy("question_id").collect()]
    assert got == [2, 24, 24, None, None, None, 5, 7, None, None, None, None]


def test_intents_in_rule_order(spark):
    # Made-up questions for the test.
    texts = ["top critical accounts", "stop", "Are we at a LOSS?", "how many blacklisted", "mean balance?",
             "How many accounts are there", "biggest", "hello", None, "What is the average profit"]
    got = [r["intent"] for r in QS.answer_questions(questions(spark, texts), _ledger(spark)).orderBy("question_id").collect()]
    assert got == ["critical", "top", "profit", "blacklist", "average", "count", "top", "help", "help", "profit"]


def _ledger(spark):
    rows = []
    for i, (bal, alert, tier, blk) in enumerate([("6000.00", True, "Severe", True), ("100.00", None, "Watch", None),
                                                  ("-5.00", False, "Clear", False)], start=1):
        rows.append((i, f"Debtor_{i:04d}", dt.date(2026, 1, 1), D("10.00"), D("1.00"), D("1.00"), blk, False,
                     D(bal), D("-1000.50"), 10, alert, tier))
    ddl = ("debtor_id long, debtor_name string, billing_month date, original_debt decimal(18,2), "
           "amount_paid decimal(18,2), cost_to_acquire decimal(18,2), is_blacklisted boolean, "
           "has_external_debts boolean, remaining_balance decimal(18,2), net_profit decimal(18,2), "
           "days_past_due int, critical_alert boolean, risk_tier string")
    df = spark.createDataFrame(rows, ddl)
    assert tuple(df.columns) == UNIFIED_LEDGER_COLUMNS
    return df


def test_answers_quote_the_aggregates(spark):
    # Made-up questions for the test.
    q = questions(spark, ["critical?", "profit?", "blacklist", "average", "total accounts", "top", "??"])
    ans = [r["answer"] for r in QS.answer_questions(q, _ledger(spark)).orderBy("question_id").collect()]
    assert "Alerted: 1," in ans[0] and "R6,000.00" in ans[0]
    assert "net loss" in ans[1] and "R3,001.50" in ans[1]
    assert ans[2] == "Blacklisted: 1 (accounts: 3)."
    assert "R2,031.67" in ans[3]
    assert "books: 3." in ans[4]
    assert ans[5].index("debtor 1 ") < ans[5].index("debtor 2 ")
    assert ans[6] == QS.HELP_TEXT


def test_context_kinds_and_prompts(spark):
    # Made-up questions for the test.
    q = questions(spark, ["Tell me about Debtor_0002", "debtor 77 flagged?", "which are worth pursuing",
                          "overall?", None])
    ctx = {r["question_id"]: r for r in QS.question_context(q, _ledger(spark)).collect()}
    assert ctx[0]["context_kind"] == "account" and ctx[0]["debtor_id"] == 2 and "debtor_id=2" in ctx[0]["context"]
    assert ctx[1]["context_kind"] == "flagged_summary" and ctx[1]["debtor_id"] is None
    assert "accounts = 1\n" in ctx[1]["context"] and "Rand" in ctx[1]["context"]
    assert ctx[2]["context_kind"] == "flagged_summary"
    assert ctx[3]["context_kind"] == "portfolio_summary" and "accounts = 3\n" in ctx[3]["context"]
    assert "Clear: 1, Severe: 1, Watch: 1" in ctx[3]["context"]
    assert ctx[4]["context_kind"] == "portfolio_summary"
    prompts = {r["question_id"]: r["prompt"] for r in QS.question_prompts(q, _ledger(spark)).collect()}
    assert prompts[0].startswith(QS.ASSISTANT_INSTRUCTION)
    assert prompts[0].endswith("Tell me about Debtor_0002") and ctx[0]["context"] in prompts[0]
    assert prompts[4].endswith("The question:\n")
