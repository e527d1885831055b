"""The unified risk ledger: currency conversion, registry join, guard, tiers.

Plan shape. The registry is reduced to one row per ``debtor_id`` (with the
number of registry rows behind it) by a hash aggregate with map-side partial
aggregation, then left-joined to the ledger on ``debtor_id``. The join
therefore never multiplies rows. The guard against duplicated matched ids is
a scalar subquery over the repeated registry ids. It is the same for every
row, so filters and column pruning pass it freely, and a report that needs no
flag needs no join. Both sides are large and
grow together, so no broadcast is forced; adaptive execution turns the join
into a broadcast at run time only when the reduced registry is measured
small, and splits a debtor that holds a huge share of the ledger (skew
join). Everything after the join is a projection inside one codegen stage.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.columns import count_true, decimal_lit, money_sum, round_money
from duebook.schemas import LEDGER_MONEY_COLUMNS, MASTER_MONEY_COLUMNS, UNIFIED_LEDGER_COLUMNS

SEVERE_CUTOFF = Decimal("5000")
"""Balance above which an alerted account is Severe, in reporting units at rate 1."""

TIER_SEVERE, TIER_CRITICAL, TIER_WATCH, TIER_CLEAR = "Severe", "Critical", "Watch", "Clear"

_REGISTRY_ROWS = "_registry_rows"


def _as_of_lit(as_of: dt.date | str | None) -> Column:
    if as_of is None:
        return F.current_date()
    return F.lit(as_of).cast("date") if isinstance(as_of, str) else F.lit(as_of)


def convert_currency(master: DataFrame, rate, columns=MASTER_MONEY_COLUMNS) -> DataFrame:
    """Multiply money columns by ``rate`` exactly, without rounding.

    ``rate`` is taken as an exact decimal, so ``0.01 * 16.5`` is ``0.165``
    (decimal(18,2) x 16.5 gives decimal(22,3)). A rate of 1 leaves the
    columns untouched. Nulls stay null.
    """
    if Decimal(str(rate)) == 1:
        return master
    r = decimal_lit(rate)
    return master.withColumns({c: F.col(c) * r for c in columns if c in master.columns})


def restate_currency(ledger: DataFrame, rate) -> DataFrame:
    """Restate all five money columns of a finished ledger; tiers are not recomputed."""
    return convert_currency(ledger, rate, LEDGER_MONEY_COLUMNS)


def merge_registry(master: DataFrame, registry: DataFrame) -> DataFrame:
    """Plain left join on ``debtor_id``: every ledger row, registry flags appended.

    A ledger row matching several registry rows appears once per match; a
    null id matches nothing. Use ``unified_ledger`` for the guarded join.
    """
    flags = registry.select("debtor_id", "is_blacklisted", "has_external_debts")
    return master.join(flags, on="debtor_id", how="left")


def registry_by_debtor(registry: DataFrame) -> DataFrame:
    """One row per registry ``debtor_id`` with its flags and registry row count.

    When an id has several rows the flags are arbitrary among them; such ids
    fail the guarded join if the ledger holds them.
    """
    return (
        registry.where(F.col("debtor_id").isNotNull())
        .groupBy("debtor_id")
        .agg(
            F.count(F.lit(1)).alias(_REGISTRY_ROWS),
            F.max("is_blacklisted").alias("is_blacklisted"),
            F.max("has_external_debts").alias("has_external_debts"),
        )
    )


def registry_join_guard(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry ids repeated in the registry that also occur in the ledger.

    Columns: debtor_id, registry_rows, ledger_rows. Empty means the ledger
    join keeps the ledger's row count. Both sides are pre-aggregated per id
    before the join, so a hot id costs one row per partition.
    """
    repeated = (
        registry.where(F.col("debtor_id").isNotNull())
        .groupBy("debtor_id")
        .agg(F.count(F.lit(1)).alias("registry_rows"))
        .where(F.col("registry_rows") > 1)
    )
    ledger_counts = (
        ledger.where(F.col("debtor_id").isNotNull())
        .groupBy("debtor_id")
        .agg(F.count(F.lit(1)).alias("ledger_rows"))
    )
    return repeated.join(ledger_counts, "debtor_id", "inner").select(
        "debtor_id", "registry_rows", "ledger_rows"
    )


def _duplicate_error(debtor_id: Column, billing_month: Column, rows: Column) -> Column:
    parts = ("ledger debtor_id ", debtor_id, " (billing month ", billing_month, ") matches ", rows)
    texts = [F.lit(p) if isinstance(p, str) else F.coalesce(p.cast("string"), F.lit("NA")) for p in parts]
    return F.raise_error(F.concat(*texts, F.lit(" risk registry rows; the join would duplicate ledger rows")))


def _no_duplicate_match(master: DataFrame, registry: DataFrame) -> Column:
    """True for the whole query, which fails instead if a ledger id matches several registry rows.

    Only the ledger's ids and months are read, and only for ids that the
    registry repeats.
    """
    repeated = registry.groupBy("debtor_id").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    met = master.select("debtor_id", "billing_month").join(repeated, "debtor_id")
    first = met.agg(F.min(F.struct("debtor_id", "billing_month", "rows")).alias("m"))
    error = _duplicate_error(F.col("m.debtor_id"), F.col("m.billing_month"), F.col("m.rows"))
    return first.select(F.when(F.col("m").isNotNull(), error).otherwise(F.lit(True))).scalar()


def guarded_registry_join(
    master: DataFrame, registry: DataFrame, fill_missing_flags: bool = False, debtors: DataFrame | None = None
) -> DataFrame:
    """Left join to the per-id registry; fails the query on a duplicated match, whatever a report keeps of it.

    ``registry`` is the raw registry or the output of ``registry_by_debtor``
    (which a long-running job can persist once and reuse). With the latter,
    and on streams, each joined row is checked instead: a small batch is
    then read once, and later filters stay above the check. ``debtors``
    limits the rows to its ``debtor_id`` values before they are joined; the
    check still covers the whole ledger.
    """
    by_row = master.isStreaming or _REGISTRY_ROWS in registry.columns
    by_id = registry if _REGISTRY_ROWS in registry.columns else registry_by_debtor(registry)
    kept = master if debtors is None else master.join(debtors.select("debtor_id"), "debtor_id", "left_semi")
    joined = kept.join(by_id, on="debtor_id", how="left")
    if by_row:
        # The partition id makes the check non-deterministic, so the optimizer moves nothing past it.
        error = _duplicate_error(F.col("debtor_id"), kept["billing_month"], F.col(_REGISTRY_ROWS))
        joined = joined.where(F.when(F.col(_REGISTRY_ROWS) > 1, error).otherwise(F.spark_partition_id() >= 0))
    else:
        joined = joined.where(_no_duplicate_match(master, registry))
    joined = joined.drop(_REGISTRY_ROWS)
    if fill_missing_flags:
        joined = joined.withColumns(
            {c: F.coalesce(F.col(c), F.lit(False)) for c in ("is_blacklisted", "has_external_debts")}
        )
    return joined


def remaining_balance_col() -> Column:
    return round_money(F.col("original_debt") - F.col("amount_paid"))


def net_profit_col() -> Column:
    return round_money(F.col("amount_paid") - F.col("cost_to_acquire"))


def days_past_due_col(as_of: dt.date | str | None = None) -> Column:
    """Days from the billing month to ``as_of`` (default today); negative when post-dated."""
    return F.datediff(_as_of_lit(as_of), F.col("billing_month"))


def critical_alert_col(balance: Column | None = None) -> Column:
    """balance > 0 AND (blacklisted OR external debts), three-valued."""
    bal = F.col("remaining_balance") if balance is None else balance
    return (bal > 0) & (F.col("is_blacklisted") | F.col("has_external_debts"))


def risk_tier_col(rate=1) -> Column:
    """First match: Severe, Critical, Watch, Clear. The Severe cutoff scales with ``rate``."""
    cutoff = F.lit(SEVERE_CUTOFF * Decimal(str(rate)))
    alert = F.col("critical_alert")
    bal = F.col("remaining_balance")
    return (
        F.when(alert & (bal > cutoff), F.lit(TIER_SEVERE))
        .when(alert, F.lit(TIER_CRITICAL))
        .when(bal > 0, F.lit(TIER_WATCH))
        .otherwise(F.lit(TIER_CLEAR))
    )


def derive_risk(joined: DataFrame, rate=1, as_of: dt.date | str | None = None, keep=()) -> DataFrame:
    """Add balance, profit, age, alert and tier to joined ledger rows.

    Returns the 13 ledger columns followed by any ``keep`` columns.
    """
    derived = joined.withColumns(
        {
            "remaining_balance": remaining_balance_col(),
            "net_profit": net_profit_col(),
            "days_past_due": days_past_due_col(as_of),
        }
    )
    derived = derived.withColumn("critical_alert", critical_alert_col())
    derived = derived.withColumn("risk_tier", risk_tier_col(rate))
    return derived.select(*UNIFIED_LEDGER_COLUMNS, *keep)


def unified_ledger(
    master: DataFrame,
    registry: DataFrame,
    rate=1,
    as_of: dt.date | str | None = None,
    fill_missing_flags: bool = False,
    keep=(),
    debtors: DataFrame | None = None,
) -> DataFrame:
    """The unified risk ledger: one row per master-ledger row, 13 columns.

    Converts money by ``rate`` (exact), joins the registry flags (failing
    when a ledger id matches several registry rows), then derives
    ``remaining_balance`` and ``net_profit`` (rounded half-up to cents),
    ``days_past_due`` (``as_of`` minus billing month, default today),
    ``critical_alert`` and ``risk_tier``. An owing debtor absent from the
    registry gets null flags, a null alert and the ``Watch`` tier unless
    ``fill_missing_flags`` reads missing flags as false. ``keep`` names
    extra input columns (such as ``received_at``) to carry to the end, and
    ``debtors`` the only ids wanted, if not all.
    """
    converted = convert_currency(master, rate)
    joined = guarded_registry_join(converted, registry, fill_missing_flags, debtors)
    return derive_risk(joined, rate, as_of, keep)


def latest_versions(ledger: DataFrame, key: str = "debtor_id", version: str = "received_at") -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``version``.

    Rows equal in key and version are identical, so re-deliveries collapse.
    ``max_by`` is aggregated within each partition before the shuffle (sorted,
    as its buffer holds whole rows), so a hot key sends one row per partition.
    """
    others = [c for c in ledger.columns if c != key]
    picked = ledger.groupBy(key).agg(F.max_by(F.struct(*others), F.col(version)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*ledger.columns)


def registry_coverage(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """How many debtors are in the ledger, the registry or both, what they owe, and whose flags conflict.

    Each debtor counts once, with the balance of its latest ledger version.
    Flags conflict when a debtor's registry rows differ in either of them;
    a missing flag differs from a given one.
    """
    owed = latest_versions(ledger.select("debtor_id", "original_debt", "amount_paid", "received_at")).select(
        "debtor_id", (F.col("original_debt") - F.col("amount_paid")).alias("balance"), F.lit(True).alias("in_ledger")
    )
    flags = [F.coalesce(F.col(c).cast("int"), F.lit(-1)) for c in ("is_blacklisted", "has_external_debts")]
    differ = [F.min(flag) != F.max(flag) for flag in flags]
    screened = registry.groupBy("debtor_id").agg((differ[0] | differ[1]).alias("conflicting"))
    coverage = (
        F.when(F.col("in_ledger").isNull(), "registry only")
        .when(F.col("conflicting").isNull(), "ledger only")
        .otherwise("both")
    )
    return (
        owed.join(screened, "debtor_id", "full_outer")
        .groupBy(coverage.alias("coverage"))
        .agg(
            F.count(F.lit(1)).alias("n_debtors"),
            money_sum("balance").alias("total_balance"),
            count_true("conflicting").alias("n_conflicting"),
        )
    )


def critical_accounts(ledger: DataFrame) -> DataFrame:
    """Rows whose alert is true; false and null alerts are dropped."""
    return ledger.where(F.col("critical_alert"))


def settled_accounts(ledger: DataFrame) -> DataFrame:
    """Settled or overpaid rows (balance <= 0) with their flags and alert."""
    return ledger.where(F.col("remaining_balance") <= 0).select(
        "debtor_id",
        "original_debt",
        "amount_paid",
        "remaining_balance",
        "is_blacklisted",
        "has_external_debts",
        "critical_alert",
    )


def rate_audit(spark, rate) -> DataFrame:
    """One row recording the conversion rate a run used and when."""
    return spark.range(1).select(
        decimal_lit(rate).alias("exchange_rate_used"), F.current_timestamp().alias("fetched_at")
    )
