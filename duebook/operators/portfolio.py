"""Portfolio reports over any frame with the unified-ledger columns.

Each report is one aggregation (with map-side partial aggregation) or a
bounded top-k, so each costs a single pass over the ledger. Sums skip nulls
and are 0 when nothing is summed. Sorts put nulls last and break ties by
ascending ``debtor_id`` so results are repeatable. Because every report
takes a DataFrame, a filtered ledger or the result of SQL on the ledger view
feeds them the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.columns import (
    bool_text,
    cents_sum,
    from_cents,
    half_up_ratio,
    money_sum,
    money_text,
    scalar_columns,
)
from duebook.operators.ledger import TIER_CRITICAL, TIER_SEVERE
from duebook.schemas import MONEY_SUM

LEDGER_VIEW = "ledger"


CUBE_KEYS = ("billing_month", "risk_tier", "critical_alert", "is_blacklisted", "has_external_debts")


def portfolio_cube(ledger: DataFrame) -> DataFrame:
    """The ledger summed up by month, tier, alert and flags: what the reports marked "ledger or cube" need of it.

    One row per combination that occurs, null being a value of its own, with
    rows, rows with a balance, total balance and total net profit. Its size
    follows the number of months, not of accounts.
    """
    return ledger.groupBy(*CUBE_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("remaining_balance").alias("n_with_balance"),
        money_sum("remaining_balance").alias("total_balance"),
        money_sum("net_profit").alias("total_net_profit"),
    )


def _weighed(ledger: DataFrame) -> DataFrame:
    """A cube as it is; a ledger's rows with the cube's figures for one row each."""
    if "n_with_balance" in ledger.columns:
        return ledger
    figures = {"n": F.lit(1)}
    if "remaining_balance" in ledger.columns:
        figures["n_with_balance"] = F.col("remaining_balance").isNotNull().cast("int")
        figures["total_balance"] = F.col("remaining_balance")
    if "net_profit" in ledger.columns:
        figures["total_net_profit"] = F.col("net_profit")
    return ledger.withColumns(figures)


def _rows(condition: Column | None = None) -> Column:
    """Number of ledger rows, or of those for which a condition is true."""
    n = F.col("n") if condition is None else F.when(condition, F.col("n"))
    return F.coalesce(F.sum(n), F.lit(0)).cast("long")


def monthly_pnl(ledger: DataFrame) -> DataFrame:
    """Net profit per billing month as stored (no truncation), Profit or Loss. Ledger or cube."""
    return (
        _weighed(ledger).groupBy("billing_month")
        .agg(money_sum("total_net_profit").alias("total_net_profit"))
        .withColumn(
            "result", F.when(F.col("total_net_profit") >= 0, F.lit("Profit")).otherwise(F.lit("Loss"))
        )
    )


def balance_histogram(ledger: DataFrame, bins: int = 30) -> DataFrame:
    """Balances in ``bins`` equal-width bins per alert status, on shared edges.

    Bin centres are ``lo + k (hi - lo) / (bins - 1)``; a balance goes to the
    least ``k`` with ``2 (bins - 1) (x - lo) <= (2k + 1)(hi - lo)``, computed
    exactly in decimals, so bins are right-closed and the first is centred on
    the minimum. All rows fall in bin 0 when every balance is equal. The
    range is a one-row aggregate attached as scalar subqueries.
    """
    rows = ledger.select("remaining_balance", "critical_alert").where(
        F.col("remaining_balance").isNotNull()
    )
    bounds = rows.agg(F.min("remaining_balance").alias("_lo"), F.max("remaining_balance").alias("_hi"))

    def cents(c):
        return (F.col(c) * 100).cast("decimal(38,0)")

    # Exact integer arithmetic in cents: the least k with
    # lhs <= (2k + 1) span is floor((lhs + span - 1) / (2 span)).
    binned = (
        rows.select("*", *scalar_columns(bounds))
        .withColumns(
            {
                "_span": cents("_hi") - cents("_lo"),
                "_lhs": F.lit(2 * (bins - 1)) * (cents("remaining_balance") - cents("_lo")),
            }
        )
        .withColumn(
            "bin",
            F.when(F.col("_span") == 0, F.lit(0))
            .otherwise(F.expr("(_lhs + _span - 1) div (2 * _span)"))
            .cast("int"),
        )
    )
    counts = binned.groupBy("bin", "critical_alert").agg(
        F.count(F.lit(1)).alias("n"), F.min("_lo").alias("_lo"), F.min("_hi").alias("_hi")
    )
    center = F.when(F.col("_hi") == F.col("_lo"), F.col("_lo").cast("double")).otherwise(
        F.col("_lo").cast("double")
        + F.col("bin") * (F.col("_hi") - F.col("_lo")).cast("double") / F.lit(float(bins - 1))
    )
    return counts.select(
        F.col("bin").cast("int").alias("bin"),
        "critical_alert",
        center.alias("bin_center"),
        F.col("n").cast("long").alias("n"),
    )


def risk_matrix(ledger: DataFrame, cell_days: int | None = None, cell_balance: int | None = None) -> DataFrame:
    """Points of the days-by-balance risk chart, or counts per grid cell.

    Without cell sizes, one point per account. With them, one row per
    (days_cell, balance_cell, risk_tier) with ``floor`` cells (negative
    values get negative cells).
    """
    if cell_days is None or cell_balance is None:
        return ledger.select("debtor_id", "days_past_due", "remaining_balance", "risk_tier")
    rows = ledger.where(F.col("days_past_due").isNotNull() & F.col("remaining_balance").isNotNull())
    return (
        rows.select(
            F.floor(F.col("days_past_due") / F.lit(cell_days)).cast("long").alias("days_cell"),
            F.floor(F.col("remaining_balance") / F.lit(cell_balance)).cast("long").alias("balance_cell"),
            "risk_tier",
        )
        .groupBy("days_cell", "balance_cell", "risk_tier")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def portfolio_kpis(ledger: DataFrame) -> DataFrame:
    """Accounts, alerts, total outstanding and total net profit; one row. Ledger or cube."""
    return _weighed(ledger).agg(
        _rows().alias("accounts"),
        _rows(F.col("critical_alert")).alias("alerts"),
        money_sum("total_balance").alias("total_outstanding"),
        money_sum("total_net_profit").alias("total_net_profit"),
    )


def tier_breakdown(ledger: DataFrame) -> DataFrame:
    """Rows per risk tier that occurs. Ledger or cube."""
    return _weighed(ledger).groupBy("risk_tier").agg(_rows().alias("n"))


def quick_insights(ledger: DataFrame) -> DataFrame:
    """Alert and Severe counts, total outstanding and the tier with most rows. Ledger or cube.

    One pass sums up each tier, and the handful of tier rows is folded into
    one. A tie for most rows goes to the alphabetically first tier.
    """
    tiers = _weighed(ledger).groupBy("risk_tier").agg(
        _rows(F.col("critical_alert")).alias("alerts"), money_sum("total_balance").alias("outstanding"), _rows().alias("n")
    )
    order = F.when(F.col("risk_tier").isNotNull(), F.struct(-F.col("n"), "risk_tier"))
    totals = tiers.agg(
        F.coalesce(F.sum("alerts"), F.lit(0)).cast("long").alias("alert_count"),
        F.coalesce(F.sum(F.when(F.col("risk_tier") == TIER_SEVERE, F.col("n"))), F.lit(0)).cast("long").alias("severe_count"),
        money_sum("outstanding").alias("total_outstanding"),
        F.min_by("risk_tier", order).alias("top_tier"),
    )
    return totals.withColumn(
        "insight",
        F.when(F.col("top_tier").isNull(), F.lit("No risk-tier information available"))
        .otherwise(F.concat(F.col("top_tier"), F.lit(" contains the most accounts"))),
    )


def top_by(ledger: DataFrame, order_col: str, k: int, columns: list[str]) -> DataFrame:
    """The first ``k`` rows by ``order_col`` descending (nulls last), then id.

    Spark plans ``orderBy().limit(k)`` as a bounded top-k per partition
    followed by a merge of at most ``k`` rows per partition.
    """
    top = ledger.orderBy(F.col(order_col).desc_nulls_last(), F.col("debtor_id").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col(order_col).desc_nulls_last(), F.col("debtor_id").asc_nulls_last())
    # The window runs over at most k rows.
    return top.select(F.row_number().over(w).cast("int").alias("position"), *columns)


#: Upper limits, in days overdue, of the bands of the aging report.
AGING_BANDS = {"0-30": 30, "31-90": 90, "91-180": 180}


def aging_buckets(ledger: DataFrame) -> DataFrame:
    """aging_band, n, total_balance: rows and balances per band of days overdue; bands without rows are absent."""
    days = F.col("days_past_due")
    band = F.when(days.isNull(), F.lit("Unknown")).when(days < 0, F.lit("Not due"))
    for name, most in AGING_BANDS.items():
        band = band.when(days <= most, F.lit(name))
    return ledger.groupBy(band.otherwise(F.lit("181+")).alias("aging_band")).agg(
        F.count(F.lit(1)).alias("n"), money_sum("remaining_balance").alias("total_balance")
    )


def top_balances(ledger: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest remaining balances, with id and name."""
    return top_by(ledger, "remaining_balance", k, ["debtor_id", "debtor_name", "remaining_balance"])


def alert_feed(ledger: DataFrame, k: int = 4) -> DataFrame:
    """The ``k`` most urgent alerted accounts with a one-line description."""
    order = [
        F.col("days_past_due").desc_nulls_last(),
        F.col("remaining_balance").desc_nulls_last(),
        F.col("debtor_id").asc_nulls_last(),
    ]
    top = ledger.where(F.col("critical_alert")).orderBy(*order).limit(k)
    description = F.when(
        F.col("days_past_due") > 0,
        F.concat(F.lit("Payment overdue by "), F.col("days_past_due").cast("string"), F.lit(" days")),
    ).otherwise(F.lit("Critical account requires review"))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "debtor_id",
        "debtor_name",
        "remaining_balance",
        "days_past_due",
        "risk_tier",
        description.alias("description"),
    )


def critical_exposure(ledger: DataFrame) -> DataFrame:
    """Alerted accounts out of all accounts, and their total balance. Ledger or cube."""
    return _weighed(ledger).agg(
        _rows(F.col("critical_alert")).alias("alerted"),
        _rows().alias("accounts"),
        money_sum(F.when(F.col("critical_alert"), F.col("total_balance"))).alias("alerted_balance"),
    )


def profit_verdict(ledger: DataFrame) -> DataFrame:
    """Total net profit, ``net profit`` / ``net loss`` and the absolute amount. Ledger or cube."""
    total = _weighed(ledger).agg(money_sum("total_net_profit").alias("total_net_profit"))
    return total.select(
        "total_net_profit",
        F.when(F.col("total_net_profit") >= 0, F.lit("net profit")).otherwise(F.lit("net loss")).alias("verdict"),
        F.abs(F.col("total_net_profit")).alias("amount"),
    )


def portfolio_stats(ledger: DataFrame) -> DataFrame:
    """Blacklisted count, mean remaining balance (cents, half-up) and accounts. Ledger or cube."""
    counted = F.coalesce(F.sum("n_with_balance"), F.lit(0)).cast("decimal(12,0)")
    return _weighed(ledger).agg(
        _rows(F.col("is_blacklisted")).alias("blacklisted"),
        from_cents(half_up_ratio(cents_sum("total_balance"), counted)).alias("mean_balance"),
        _rows().alias("accounts"),
    )


def portfolio_summary(ledger: DataFrame, flagged_only: bool | None = None) -> DataFrame:
    """Counts, totals, tier breakdown and flag counts, per scope. Ledger or cube.

    ``flagged_only=None`` gives two rows, scope ``all`` and ``flagged``
    (alerted rows only); ``True`` / ``False`` give just that scope. Both
    scopes come from one pass: each row is tagged with the scopes it belongs
    to, aggregated per (scope, tier) with map-side partial aggregation, and
    the at most eight per-tier rows are folded into one row per scope. A
    scope without rows still gets a row of zeros.
    """
    spark = ledger.sparkSession
    scopes = [s for s, keep in (("all", flagged_only in (None, False)), ("flagged", flagged_only in (None, True))) if keep]
    tagged = _weighed(ledger).withColumn(
        "scope",
        F.explode(
            F.when(F.col("critical_alert"), F.array(F.lit("all"), F.lit("flagged"))).otherwise(F.array(F.lit("all")))
        ),
    ).where(F.col("scope").isin(*scopes))
    per_tier = tagged.groupBy("scope", "risk_tier").agg(
        _rows().alias("accounts"),
        _rows(F.col("critical_alert")).alias("alerts"),
        F.sum("total_balance").alias("outstanding"),
        F.sum("total_net_profit").alias("net_profit"),
        _rows(F.col("is_blacklisted")).alias("blacklisted"),
        _rows(F.col("has_external_debts")).alias("external_debts"),
    )
    tier_text = F.array_join(
        F.sort_array(
            F.collect_list(
                F.when(
                    F.col("risk_tier").isNotNull(),
                    F.concat(F.col("risk_tier"), F.lit(": "), F.col("accounts").cast("string")),
                )
            )
        ),
        ", ",
    )
    # At most one row per (scope, tier) reaches this second aggregate.
    per_scope = per_tier.groupBy("scope").agg(
        F.sum("accounts").alias("accounts"),
        F.sum("alerts").alias("alerts"),
        F.sum("outstanding").alias("outstanding"),
        F.sum("net_profit").alias("net_profit"),
        tier_text.alias("tier_counts"),
        F.sum("blacklisted").alias("blacklisted"),
        F.sum("external_debts").alias("external_debts"),
    )
    scope_table = spark.createDataFrame([(s,) for s in scopes], "scope string")
    joined = scope_table.join(F.broadcast(per_scope), "scope", "left")
    return joined.select(
        "scope",
        F.coalesce(F.col("accounts"), F.lit(0)).cast("long").alias("accounts"),
        F.coalesce(F.col("alerts"), F.lit(0)).cast("long").alias("alerts"),
        F.coalesce(F.col("outstanding"), F.lit(0)).cast(MONEY_SUM).alias("outstanding"),
        F.coalesce(F.col("net_profit"), F.lit(0)).cast(MONEY_SUM).alias("net_profit"),
        F.coalesce(F.col("tier_counts"), F.lit("")).alias("tier_counts"),
        F.coalesce(F.col("blacklisted"), F.lit(0)).cast("long").alias("blacklisted"),
        F.coalesce(F.col("external_debts"), F.lit(0)).cast("long").alias("external_debts"),
    )


def account_lookup(ledger: DataFrame, ids: DataFrame | list[int]) -> DataFrame:
    """Full ledger rows for the requested debtor ids.

    ``ids`` is a frame with a ``debtor_id`` column (or a list). A semi join
    returns each ledger row once however often its id is requested.
    """
    if isinstance(ids, list):
        spark = ledger.sparkSession
        ids = spark.createDataFrame([(int(i),) for i in ids], "debtor_id long")
    return ledger.join(ids.select("debtor_id").where(F.col("debtor_id").isNotNull()), "debtor_id", "left_semi")


def _matching(ledger: DataFrame, search: str) -> DataFrame:
    """Rows whose name, tier or id contains the text, whatever its case; all rows for an empty one."""
    term = search.lower()
    if not term:
        return ledger
    texts = (F.lower("debtor_name"), F.lower("risk_tier"), F.col("debtor_id").cast("string"))
    return ledger.where(reduce(Column.__or__, [F.coalesce(text.contains(F.lit(term)), F.lit(False)) for text in texts]))


def account_pages(ledger: DataFrame, search: str = "", page_size: int = 10) -> Iterator[list[Row]]:
    """The pages of ``browse_accounts`` by balance one after another, each at the cost of the first.

    A page starts behind the last row of the one before instead of counting
    all rows up to there. Rows equal to that one are told apart by how many of
    them were shown.
    """
    rows = _matching(ledger, search)
    order = [F.col("remaining_balance").desc_nulls_last(), F.col("debtor_id").asc_nulls_last()]
    last, equal, position = None, 0, 0
    while True:
        rest = rows
        if last:
            balance, debtor = (F.lit(value) for value in last)
            same = F.col("remaining_balance").eqNullSafe(balance)
            lower = F.col("remaining_balance").isNull() & balance.isNotNull() | (F.col("remaining_balance") < balance)
            onwards = F.col("debtor_id").isNull() | (F.col("debtor_id") >= debtor)
            rest = rows.where(F.coalesce(lower, F.lit(False)) | (same & F.coalesce(onwards, F.lit(False))))
        page = rest.orderBy(*order).limit(equal + page_size).select(*BROWSE_COLUMNS).collect()[equal:]
        if not page:
            return
        keys = [(row["remaining_balance"], row["debtor_id"]) for row in page]
        equal = keys.count(keys[-1]) + (equal if keys[-1] == last and keys[0] == last else 0)
        last = keys[-1]
        yield [Row(position=position + k, **row.asDict()) for k, row in enumerate(page, 1)]
        position += len(page)


BROWSE_COLUMNS = ("debtor_id", "debtor_name", "remaining_balance", "days_past_due", "critical_alert", "risk_tier")


def browse_accounts(
    ledger: DataFrame,
    search: str = "",
    page: int = 0,
    page_size: int = 10,
    sort_by: str = "remaining_balance",
    descending: bool = True,
) -> DataFrame:
    """Case-insensitive search over name, tier and id, sorted, one page.

    Matching is a substring test on lower-cased text (no trimming or accent
    folding); an empty search matches every row. Page ``p`` (0-based) holds
    the rows at positions ``p * size + 1`` to ``(p + 1) * size`` of the
    sorted matches, each with that 1-based position. The page is a bounded
    top-(page+1)*size followed by an offset; ``account_pages`` reads far into
    the matches without it.
    """
    rows = _matching(ledger, search)
    key = F.col(sort_by).desc_nulls_last() if descending else F.col(sort_by).asc_nulls_last()
    order = [key, F.col("debtor_id").asc_nulls_last()]
    first = page * page_size
    window = rows.orderBy(*order).limit(first + page_size)
    numbered = window.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.where(F.col("position") > first).select("position", *BROWSE_COLUMNS)


def format_accounts(ledger: DataFrame, symbol: str = "R") -> DataFrame:
    """Report projection: currency texts, upper-case flags and tier, highlight."""
    return ledger.select(
        "debtor_id",
        "debtor_name",
        money_text("original_debt", symbol).alias("original_debt_text"),
        money_text("amount_paid", symbol).alias("amount_paid_text"),
        money_text("remaining_balance", symbol).alias("remaining_balance_text"),
        money_text("net_profit", symbol).alias("net_profit_text"),
        bool_text("is_blacklisted").alias("blacklisted_text"),
        bool_text("has_external_debts").alias("external_debts_text"),
        F.upper(F.col("risk_tier")).alias("tier_text"),
        F.coalesce(F.col("risk_tier").isin(TIER_SEVERE, TIER_CRITICAL), F.lit(False)).alias("highlight"),
    )


def approx_balance_quantiles(
    ledger: DataFrame, quantiles=(0.25, 0.5, 0.75, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate balance quantiles per risk tier, from mergeable sketches.

    ``percentile_approx`` keeps a bounded sketch per tier and partition and
    merges them, so a tier of any size costs constant memory; the rank error
    is at most about n / accuracy. ``n`` is the exact count.
    """
    qs = [float(q) for q in quantiles]
    per_tier = (
        ledger.where(F.col("remaining_balance").isNotNull())
        .groupBy("risk_tier")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("remaining_balance", qs, accuracy).alias("_values"),
        )
    )
    exploded = per_tier.select(
        "risk_tier",
        "n",
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_values").alias("v"))),
    )
    return exploded.select(
        "risk_tier",
        F.col("col.q").cast("double").alias("q"),
        F.col("n").cast("long").alias("n"),
        F.col("col.v").cast("decimal(18,2)").alias("value"),
    )


def register_ledger_view(ledger: DataFrame, name: str = LEDGER_VIEW) -> str:
    """Expose a ledger frame to SQL as a temporary view; returns its name."""
    ledger.createOrReplaceTempView(name)
    return name


def ledger_sql(spark: SparkSession, query: str, args: dict | None = None) -> DataFrame:
    """Run caller-written SQL (with named ``:params``) against registered views."""
    return spark.sql(query, args=args or {})


FLAGGED_ABOVE_BALANCE_SQL = """
SELECT * FROM {view}
WHERE critical_alert AND remaining_balance > :threshold
ORDER BY remaining_balance DESC, debtor_id
"""

TIER_BALANCE_TOTAL_SQL = """
SELECT risk_tier,
       COUNT(*) AS n,
       CAST(COALESCE(SUM(remaining_balance), 0) AS DECIMAL(28,2)) AS total_balance
FROM {view}
GROUP BY risk_tier
"""


def flagged_above_balance(spark: SparkSession, view: str = LEDGER_VIEW, threshold=5000) -> DataFrame:
    """Alerted accounts above a balance threshold, largest first, via SQL."""
    from decimal import Decimal

    return ledger_sql(spark, FLAGGED_ABOVE_BALANCE_SQL.format(view=view), {"threshold": Decimal(str(threshold))})


def tier_balance_total(spark: SparkSession, view: str = LEDGER_VIEW, tier: str | None = None) -> DataFrame:
    """Total remaining balance and rows per risk tier (or for one tier), via SQL."""
    df = ledger_sql(spark, TIER_BALANCE_TOTAL_SQL.format(view=view))
    return df.where(F.col("risk_tier") == tier) if tier is not None else df

