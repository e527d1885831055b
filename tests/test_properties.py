"""Property checks against brute force on random small inputs."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from duebook.operators import model as M
from duebook.operators import portfolio as P

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 1)), min_size=1, max_size=60))
def test_exact_auc_equals_pair_counting(spark, pairs):
    rows = [("s", score / 6.0, label) for score, label in pairs]
    df = spark.createDataFrame(rows, "source string, predicted_probability double, outcome_repaid int")
    got = {r["scope"]: r["auc"] for r in M.auc_by_scope(df, n_buckets=4).collect()}
    pos = [s for _, s, y in rows if y == 1]
    neg = [s for _, s, y in rows if y == 0]
    if not pos or not neg:
        assert got["all"] is None
        return
    wins = sum(Fraction(1) if p > q else Fraction(1, 2) if p == q else Fraction(0) for p in pos for q in neg)
    assert abs(got["all"] - float(wins / (len(pos) * len(neg)))) < 1e-12


@SLOW
@given(st.lists(st.integers(-500000, 500000), min_size=1, max_size=40))
def test_histogram_bins_follow_the_rule(spark, cents):
    balances = [Decimal(c).scaleb(-2) for c in cents]
    ddl = "debtor_id long, remaining_balance decimal(18,2), critical_alert boolean"
    df = spark.createDataFrame([(i, b, i % 2 == 0) for i, b in enumerate(balances)], ddl)
    lo, hi = min(balances), max(balances)

    def expected_bin(x):
        if lo == hi:
            return 0
        k = 0
        while 58 * (x - lo) > (2 * k + 1) * (hi - lo):
            k += 1
        return k

    want = {}
    for i, b in enumerate(balances):
        key = (expected_bin(b), i % 2 == 0)
        want[key] = want.get(key, 0) + 1
    got = {(r["bin"], r["critical_alert"]): r["n"] for r in P.balance_histogram(df).collect()}
    assert got == want
