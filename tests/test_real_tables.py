"""Queries without exact reference SQL, checked on the real small tables.

Binned AUC against the exact AUC, the fit against an independent Newton
solve, approximate quantiles against exact ranks, the model round trip,
inspection counts, and plans free of Python UDFs.
"""

from __future__ import annotations

import inspect
import math

import numpy as np
import pytest

from duebook.plans import ledger_jobs as LJ
from duebook.plans import modelling_jobs as MJ
from duebook.plans import question_jobs as QJ
from tests.conftest import duckdb_rows


def test_binned_auc_is_close_to_exact(spark, sf_small):
    exact = {r["scope"]: r for r in MJ.repayment_auc(spark, sf_small).collect()}
    binned = {r["scope"]: r for r in MJ.approx_auc_binned(spark, sf_small).collect()}
    assert set(exact) == set(binned) == {"all", "collections", "invoice_delay"}
    for scope, r in exact.items():
        assert (binned[scope]["n_pos"], binned[scope]["n_neg"]) == (r["n_pos"], r["n_neg"])
        assert abs(binned[scope]["auc"] - r["auc"]) <= 0.005


def test_fit_on_training_rows_matches_newton(spark, sf_small):
    rows = duckdb_rows(sf_small, MJ.LABELED_ROWS_SQL)
    kept = [(float(r[3]), r[4], r[2]) for r in rows if r[2] is not None and r[3] is not None and r[4] is not None]
    X = np.array([[1.0, b, q] for b, q, _ in kept])
    y = np.array([float(v) for *_, v in kept])
    beta = np.zeros(3)
    for _ in range(60):
        p = 1 / (1 + np.exp(-X @ beta))
        beta = beta + np.linalg.solve(X.T @ (X * (p * (1 - p))[:, None]), X.T @ (y - p))
    got = {r["term"]: r for r in MJ.fit_repayment_model(spark, sf_small).collect()}
    assert got["intercept"]["rows_used"] == len(kept)
    assert got["intercept"]["rows_dropped"] == len(rows) - len(kept)
    assert got["intercept"]["estimate"] == pytest.approx(beta[0], rel=1e-6, abs=1e-9)
    assert got["balance_amount"]["estimate"] == pytest.approx(beta[1], rel=1e-5, abs=1e-12)
    assert got["debt_ratio"]["estimate"] == pytest.approx(beta[2], rel=1e-6, abs=1e-9)


def test_approx_quantiles_are_data_values_near_the_rank(spark, sf_small):
    balances = {}
    for r in duckdb_rows(sf_small, LJ.UNIFIED_LEDGER_SQL):
        if r[8] is not None:
            balances.setdefault(r[12], []).append(r[8])
    for r in LJ.approx_balance_quantiles(spark, sf_small).collect():
        values = sorted(balances[r["risk_tier"]])
        n = len(values)
        assert r["n"] == n
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_model_roundtrip_keeps_estimates(spark, sf_small):
    rows = MJ.model_roundtrip(spark, sf_small).collect()
    assert {r["term"] for r in rows} == {"intercept", "balance_amount", "debt_ratio"}
    for r in rows:
        assert r["fitted_estimate"] == r["loaded_estimate"]
        assert r["fitted_mean_probability"] == r["loaded_mean_probability"]


def test_inspect_counts_sampled_rows(spark, sf_small):
    rows = MJ.inspect_dataset(spark, sf_small).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r["table_name"], []).append(r)
    assert set(by_table) == {"bank_recoveries", "collection_accounts", "invoice_delays", "bank_loans"}
    counts = {t: duckdb_rows(sf_small, f"SELECT count(*) FROM {t}")[0][0] for t in by_table}
    for t, cols in by_table.items():
        assert {c["rows_sampled"] for c in cols} == {min(5000, counts[t])}
        assert sorted(c["column_position"] for c in cols) == list(range(1, len(cols) + 1))
    types = {(r["table_name"], r["column_name"]): r["data_type"] for r in rows}
    assert types[("invoice_delays", "amount")] == "decimal(18,2)"
    assert types[("bank_recoveries", "id")] == "bigint"


def test_train_evaluate_rank_reports_exact_split_sizes(spark, sf_small):
    n = duckdb_rows(sf_small, MJ.LABELED_ROWS_SQL.replace("SELECT * FROM labeled", "SELECT count(*) FROM labeled"))[0][0]
    rows = {r["split"]: r for r in MJ.train_evaluate_rank(spark, sf_small).collect()}
    train = math.floor(0.70 * n)
    assert rows["validation"]["n_split"] == math.floor(0.85 * n) - train
    assert rows["test"]["n_split"] == n - math.floor(0.85 * n)
    for r in rows.values():
        assert r["n_rows"] <= r["n_split"]
        assert 0 <= r["accuracy"] <= 1 and 0 <= r["auc"] <= 1


QUERY_MODULES = (LJ, MJ, QJ,)
SKIP = {"ledger_batch_run", "train_evaluate_rank", "recovery_rankings", "recovery_rankings_fitted",
        "score_new_accounts", "model_roundtrip"}


def _plain_queries():
    for module in QUERY_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params == ["spark", "folder"] and not name.startswith("_"):
                if name not in SKIP:
                    yield name, fn


def test_plans_have_no_python_udfs(spark, sf_small):
    names = []
    for name, fn in _plain_queries():
        plan = fn(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        names.append(name)
    assert len(names) > 50


def _walk(node):
    yield node
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from _walk(node.executedPlan())
        return
    if name.endswith("QueryStage"):
        yield from _walk(node.plan())
        return
    children = node.children()
    for i in range(children.size()):
        yield from _walk(children.apply(i))


def test_unpartitioned_windows_only_run_over_bounded_rows(spark, sf_small):
    checked = 0
    for name, fn in _plain_queries():
        df = fn(spark, sf_small)
        df.collect()
        for node in _walk(df._jdf.queryExecution().executedPlan()):
            if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
                below = {n.nodeName() for n in _walk(node)}
                # These two order one row per calendar month, and one per bucket of a fixed number.
                assert below & {"TakeOrderedAndProject", "GlobalLimit", "CollectLimit"} or name in ("month_end_book", "batch_drift"), name
                checked += 1
    assert checked > 0


def test_confusion_counts_sum_to_evaluated_rows(spark, sf_small):
    total = sum(r["n"] for r in MJ.confusion_matrix(spark, sf_small).collect())
    assert total == MJ.evaluate_model(spark, sf_small).first()["n_rows"]


def test_drafts_follow_the_notice_rules_on_every_alert(spark, sf_small):
    import re

    rows_by_id = {}
    for r in LJ.critical_accounts(spark, sf_small).collect():
        rows_by_id.setdefault(r["debtor_id"], []).append(r)
    amount = re.compile(r"R\d{1,3}(,\d{3})*\.\d{2}")

    def days(acct):
        return "NA" if acct["days_past_due"] is None else str(acct["days_past_due"])

    def email_fits(text, acct):
        return (
            (acct["debtor_name"] if acct["debtor_name"] is not None else "NA") in text
            and f"R{acct['remaining_balance']:,.2f}" in text
            and f"{days(acct)} days" in text
            and acct["risk_tier"] in text
        )

    emails = LJ.email_drafts(spark, sf_small).collect()
    assert len(emails) == sum(len(v) for v in rows_by_id.values())
    for r in emails:
        text = r["email_draft"]
        lines = text.split("\n")
        assert len(lines) > 3 and f"#{r['debtor_id']}" in lines[0]
        assert amount.search(text) and "7 days" in text
        assert any(email_fits(text, acct) for acct in rows_by_id[r["debtor_id"]])
    for r in LJ.sms_drafts(spark, sf_small).collect():
        text = r["sms_draft"]
        assert "\n" not in text and f"Acct #{r['debtor_id']}" in text
        assert any(
            f"R{acct['remaining_balance']:,.2f}" in text and f"{days(acct)}d" in text
            for acct in rows_by_id[r["debtor_id"]]
        )
        assert r["sms_char_count"] == len(text)
        if not r["used_short"]:
            assert len(text) <= 160 and "HELP" in text and "7 days" in text


def test_answers_quote_the_promised_figures(spark, sf_small):
    alerted, _, alerted_balance = duckdb_rows(sf_small, LJ.CRITICAL_EXPOSURE_SQL)[0]
    total, verdict, amount = duckdb_rows(sf_small, LJ.PROFIT_VERDICT_SQL)[0]
    blacklisted, mean_balance, accounts = duckdb_rows(sf_small, LJ.PORTFOLIO_STATS_SQL)[0]
    top_ids = [r[1] for r in duckdb_rows(sf_small, LJ.TOP_BALANCES_SQL)]
    seen = set()
    for r in QJ.answer_questions(spark, sf_small).collect():
        intent, text = r["intent"], r["answer"]
        seen.add(intent)
        if intent == "critical":
            assert str(alerted) in text and f"R{alerted_balance:,.2f}" in text
        elif intent == "profit":
            assert verdict in text and f"R{amount:,.2f}" in text
        elif intent == "blacklist":
            assert str(blacklisted) in text and str(accounts) in text
        elif intent == "average":
            assert f"R{mean_balance:,.2f}" in text
        elif intent == "count":
            assert str(accounts) in text
        elif intent == "top":
            positions = [text.index(f"debtor {i} ") for i in top_ids]
            assert positions == sorted(positions)
        else:
            assert intent == "help"
    assert {"critical", "profit", "top", "help"} <= seen


def test_contexts_and_prompts_on_real_questions(spark, sf_small):
    from duebook.operators.questions import ASSISTANT_INSTRUCTION

    questions = {r[0]: r[2] for r in duckdb_rows(sf_small, "SELECT * FROM portfolio_questions")}
    ids = {r[0]: r[1] for r in duckdb_rows(sf_small, QJ.EXTRACT_DEBTOR_ID_SQL)}
    ledger_rows = {}
    for r in duckdb_rows(sf_small, LJ.UNIFIED_LEDGER_SQL):
        ledger_rows[r[0]] = ledger_rows.get(r[0], 0) + 1
    summary = {r[0]: r for r in duckdb_rows(sf_small, LJ.PORTFOLIO_SUMMARY_SQL)}
    contexts = {r["question_id"]: r for r in QJ.question_context(spark, sf_small).collect()}
    assert set(contexts) == set(questions)
    for qid, c in contexts.items():
        did = ids[qid]
        if did is not None and did in ledger_rows:
            assert c["context_kind"] == "account" and c["debtor_id"] == did
            assert c["context"].count(f"debtor_id={did};") == ledger_rows[did]
        else:
            text = (questions[qid] or "").lower()
            flagged = any(t in text for t in ("flagged", "critical", "worth pursuing"))
            scope = "flagged" if flagged else "all"
            assert c["context_kind"] == ("flagged_summary" if flagged else "portfolio_summary")
            assert c["debtor_id"] is None
            assert f"accounts = {summary[scope][1]}\n" in c["context"]
            assert summary[scope][5] in c["context"]
    for r in QJ.question_prompts(spark, sf_small).collect():
        prompt, qid = r["prompt"], r["question_id"]
        assert prompt.startswith(ASSISTANT_INSTRUCTION)
        assert contexts[qid]["context"] in prompt
        assert prompt.endswith(questions[qid] or "")


def test_format_accounts_matches_the_text_rules_exactly(spark, sf_small):
    from collections import Counter

    def money(x):
        return "NA" if x is None else f"{'-' if x < 0 else ''}R{abs(x):,.2f}"

    def flag(b):
        return "NA" if b is None else ("TRUE" if b else "FALSE")

    want = Counter()
    for r in duckdb_rows(sf_small, LJ.UNIFIED_LEDGER_SQL):
        (did, name, _, debt, paid, _, blk, ext, bal, profit, _, _, tier) = r
        want[(did, name, money(debt), money(paid), money(bal), money(profit), flag(blk), flag(ext),
              tier.upper(), tier in ("Severe", "Critical"))] += 1
    got = Counter(tuple(r) for r in LJ.format_accounts(spark, sf_small).collect())
    assert got == want
