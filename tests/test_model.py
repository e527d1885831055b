"""Model fit against an independent Newton solve, AUC against brute force, scoring rules."""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pytest

from duebook.operators import model as M
from duebook.schemas import MODELING_SCHEMA

D = Decimal


def _newton(X, y, iters=50):
    X1 = np.column_stack([np.ones(len(X)), X])
    beta = np.zeros(X1.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X1 @ beta))
        W = p * (1 - p)
        H = X1.T @ (X1 * W[:, None])
        beta = beta + np.linalg.solve(H, X1.T @ (y - p))
    p = 1 / (1 + np.exp(-X1 @ beta))
    cov = np.linalg.inv(X1.T @ (X1 * (p * (1 - p))[:, None]))
    dev = -2 * np.sum(y * np.log(p) + (1 - y) * np.log(1 - p))
    return beta, np.sqrt(np.diag(cov)), dev


def _training(spark, n=400, seed=5):
    rng = np.random.default_rng(seed)
    bal = rng.uniform(100, 20000, n).round(2)
    ratio = rng.uniform(0, 2, n)
    eta = 1.0 - 0.0001 * bal - 0.8 * ratio
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-eta))).astype(int)
    rows = [("collections", str(i), int(y[i]), D(f"{bal[i]:.2f}"), float(ratio[i]), None, None) for i in range(n)]
    rows.append(("collections", "x", None, D("1.00"), 1.0, None, None))
    rows.append(("collections", "y", 1, None, 1.0, None, None))
    return spark.createDataFrame(rows, MODELING_SCHEMA), np.column_stack([bal, ratio]), y


def test_fit_matches_newton_and_summary(spark):
    df, X, y = _training(spark)
    fit = M.fit_repayment_model(df)
    beta, se, dev = _newton(X, y)
    est = fit.model.estimates()
    assert fit.rows_used == 400 and fit.rows_dropped == 2
    assert est["intercept"] == pytest.approx(beta[0], rel=1e-6)
    assert est["balance_amount"] == pytest.approx(beta[1], rel=1e-5)
    assert est["debt_ratio"] == pytest.approx(beta[2], rel=1e-6)
    summary = {r["term"]: r for r in M.model_summary(spark, fit).collect()}
    assert summary["debt_ratio"]["std_error"] == pytest.approx(se[2], rel=1e-4)
    assert summary["intercept"]["residual_deviance"] == pytest.approx(dev, rel=1e-8)
    assert summary["intercept"]["df_null"] == 399 and summary["intercept"]["df_residual"] == 397
    assert summary["intercept"]["aic"] == pytest.approx(dev + 6, rel=1e-8)
    z = summary["debt_ratio"]["z_value"]
    assert summary["debt_ratio"]["p_value"] == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-9)


def test_constant_feature_gets_null_estimate(spark):
    rows = [("invoice_delay", str(i), i % 3 == 0, D(f"{100 + i * 7}.00"), 1.0, None, None) for i in range(200)]
    rows = [(s, r, int(y), b, q, d, f) for s, r, y, b, q, d, f in rows]
    fit = M.fit_repayment_model(spark.createDataFrame(rows, MODELING_SCHEMA))
    assert fit.model.estimates()["debt_ratio"] is None
    summary = {r["term"]: r for r in M.model_summary(spark, fit).collect()}
    assert summary["debt_ratio"]["std_error"] is None and summary["intercept"]["df_residual"] == 198


def test_fit_keeps_its_rows_as_plain_numbers(spark, monkeypatch):
    df, _, _ = _training(spark)
    kept, persist = [], type(df).persist
    monkeypatch.setattr(type(df), "persist", lambda rows, *level: kept.append(rows.dtypes) or persist(rows, *level))
    M.fit_repayment_model(df)
    assert kept == [[("_label", "double"), ("balance_amount", "double"), ("debt_ratio", "double")]]


def test_fit_fails_without_rows(spark):
    empty = spark.createDataFrame([("c", "a", None, D("1.00"), 1.0, None, None)], MODELING_SCHEMA)
    with pytest.raises(ValueError):
        M.fit_repayment_model(empty)


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_exact_auc_matches_pairwise_with_ties(spark):
    rng = np.random.default_rng(11)
    scores = [float(round(x, 2)) for x in rng.uniform(0, 1, 600)]
    labels = [int(rng.uniform() < s) for s in scores]
    sources = ["a" if i % 3 else "b" for i in range(600)]
    df = spark.createDataFrame(list(zip(sources, scores, labels)), "source string, predicted_probability double, outcome_repaid int")
    got = {r["scope"]: r for r in M.auc_by_scope(df, n_buckets=16).collect()}
    assert got["all"]["auc"] == pytest.approx(_brute_auc(scores, labels), abs=1e-12)
    a = [(s, y) for s, y, src in zip(scores, labels, sources) if src == "a"]
    assert got["a"]["auc"] == pytest.approx(_brute_auc(*zip(*a)), abs=1e-12)
    binned = {r["scope"]: r["auc"] for r in M.binned_auc_by_scope(df, n_bins=1000).collect()}
    assert binned["all"] == pytest.approx(got["all"]["auc"], abs=0.005)


def test_auc_all_tied_and_one_class(spark):
    tied = spark.createDataFrame([("a", 0.3, 1), ("a", 0.3, 0), ("a", 0.3, 0)], "source string, predicted_probability double, outcome_repaid int")
    assert {r["scope"]: r["auc"] for r in M.auc_by_scope(tied).collect()}["all"] == 0.5
    one = spark.createDataFrame([("a", 0.3, 1), ("a", 0.6, 1)], "source string, predicted_probability double, outcome_repaid int")
    assert M.auc_by_scope(one).first()["auc"] is None


def test_model_roundtrip_and_null_features(spark, tmp_path):
    path = str(tmp_path / "model")
    M.FIXED_SCORING_MODEL.save(spark, path)
    loaded = M.RepaymentModel.load(spark, path)
    assert loaded == M.FIXED_SCORING_MODEL
    df = spark.createDataFrame([(D("1000.00"), 0.5), (None, 0.5)], "balance_amount decimal(18,2), debt_ratio double")
    probs = [r["predicted_probability"] for r in M.predict_probability(df, loaded).collect()]
    assert probs[0] == pytest.approx(1 / (1 + math.exp(-(2.0 - 0.01 - 1.65))))
    assert probs[1] is None
