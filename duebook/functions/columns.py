"""Small column builders used across the operators.

They exist so that the null rules of the original analysis are spelled the
same way everywhere: ``max(x, 1)`` stays null for a null ``x`` (Spark's
``greatest`` would skip the null), rounding is half-up on decimals, and
missing values print as ``NA`` in text.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duebook.schemas import MONEY


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_lit(value) -> Column:
    """An exact decimal literal (``16.5`` becomes ``DECIMAL(3,1)``)."""
    return F.lit(Decimal(str(value)))


def round_money(c: Column | str, dtype: T.DataType = MONEY) -> Column:
    """Round to cents, half-up, and cast to the money type."""
    return F.round(col_of(c), 2).cast(dtype)


def floor_at_one(c: Column | str) -> Column:
    """``max(x, 1)`` that stays null when ``x`` is null."""
    x = col_of(c)
    return F.when(x.isNotNull(), F.greatest(x, F.lit(1)))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / max(denominator, 1)`` as a double; null if either is null."""
    den = floor_at_one(denominator)
    return (col_of(numerator).cast("double") / den.cast("double")).cast("double")


def grouped_number(c: Column | str) -> Column:
    """Absolute amount with comma grouping and exactly two decimals."""
    return F.format_number(F.abs(F.round(col_of(c), 2)), 2)


def money_text(c: Column | str, symbol: str = "R") -> Column:
    """Currency text: optional ``-``, the symbol, grouped digits, 2 decimals.

    ``-1234.5`` prints ``-R1,234.50``; a null amount prints ``NA``.
    """
    x = F.round(col_of(c), 2)
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(x.isNull(), F.lit("NA")).otherwise(
        F.concat(sign, F.lit(symbol), F.format_number(F.abs(x), 2))
    )


def na_text(c: Column | str) -> Column:
    """Value as text, ``NA`` when null."""
    return F.coalesce(col_of(c).cast("string"), F.lit("NA"))


def bool_text(c: Column | str) -> Column:
    """``TRUE`` / ``FALSE`` / ``NA``."""
    x = col_of(c)
    return F.when(x.isNull(), F.lit("NA")).when(x, F.lit("TRUE")).otherwise(F.lit("FALSE"))


def count_true(c: Column | str) -> Column:
    """Number of rows where a boolean condition is true (null counts as not)."""
    return F.count_if(F.coalesce(col_of(c), F.lit(False)))


def money_sum(c: Column | str) -> Column:
    """Sum that skips nulls and is 0 when nothing is summed, as DECIMAL(28,2)."""
    from duebook.schemas import MONEY_SUM

    return F.coalesce(F.sum(col_of(c)), F.lit(0)).cast(MONEY_SUM)


def half_up_ratio(numerator: Column, denominator: Column) -> Column:
    """Whole number nearest to a ratio of whole decimals, halves away from zero; null for a zero denominator.

    The remainder decides, so nothing is rounded on the way.
    """
    twice = (denominator * 2).cast("decimal(38,0)")
    raised = (F.abs(numerator) * 2 + denominator).cast("decimal(38,0)")
    whole = F.try_divide(raised - raised % F.nullif(twice, F.lit(0).cast("decimal(38,0)")), twice).cast("decimal(38,0)")
    return F.when(numerator < 0, -whole).otherwise(whole)


def cents_sum(c: Column | str) -> Column:
    """Sum of non-null money values in whole cents; 0 when there are none."""
    return (F.coalesce(F.sum(col_of(c)), F.lit(0)).cast("decimal(26,2)") * 100).cast("decimal(26,0)")


def from_cents(cents: Column) -> Column:
    """Whole cents as money."""
    return (cents.cast("decimal(28,0)") / 100).cast(MONEY)


def mean_money(c: Column | str) -> Column:
    """Mean of non-null money values, rounded once, half-up, to cents; null when there are none."""
    x = col_of(c)
    return from_cents(half_up_ratio(cents_sum(x), F.count(x).cast("decimal(12,0)")))


def scalar_columns(one_row) -> list[Column]:
    """Each column of a one-row DataFrame as a scalar subquery column.

    Attaches aggregates (a total, a range, a summary) to every row without a
    join: Catalyst runs the one-row query once, merging scalar subqueries
    over the same plan, and inlines the values.
    """
    return [one_row.select(c).scalar().alias(c) for c in one_row.columns]


def literal_columns(one_row) -> list[Column]:
    """The columns of a one-row DataFrame, computed now, as typed literals.

    For figures that many rows share and that do not change while a job runs
    (portfolio totals behind every answer or context): one small job, and
    the main plan carries plain constants.
    """
    row = one_row.first()
    return [F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in one_row.schema.fields]
