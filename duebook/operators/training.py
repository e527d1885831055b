"""Training data: map differently shaped repayment histories onto one layout.

Every source becomes ``(source, record_id, outcome_repaid, balance_amount,
debt_ratio, days_past_due, risk_flag)``. A ``SourceMapping`` names the
source's columns for each role; ``standardize`` turns it into one
projection, so the mapping costs nothing beyond the scan (and Catalyst
reads only the mapped columns). Sources are combined with a by-name union
that keeps every row; a source whose table is missing or lacks a mapped
column is skipped with a warning.
"""

from __future__ import annotations

import logging
import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.columns import safe_ratio
from duebook.schemas import MODELING_COLUMNS, MODELING_SCHEMA, MONEY

log = logging.getLogger(__name__)

BANK_DEBT, COLLECTIONS, INVOICE_DELAY, SYNTHETIC_BANKING = (
    "bank_debt",
    "collections",
    "invoice_delay",
    "synthetic_banking",
)

TRAINING_SOURCES = (COLLECTIONS, INVOICE_DELAY)
"""Sources whose labels vary; the bank-debt label is almost always 1."""

HIGH_RISK_LEVELS = ("high", "severe", "critical")
"""Lower-cased risk levels that set the risk flag."""


@dataclass(frozen=True)
class SourceMapping:
    """How one source's columns fill the common modelling roles.

    ``label`` is one of ``positive_amount`` (repaid when the column > 0),
    ``value_in`` (repaid when the column equals one of ``paid_values``,
    case-sensitively; anything else, null included, is 0) and ``zero_flag``
    (repaid when the column is 0). ``ratio_denominator`` None means a ratio
    of 1. ``risk_level`` None means no flag.
    """

    source: str
    table: str
    record_id: str
    balance: str
    label_column: str | None
    label: str
    paid_values: tuple[str, ...] = ()
    ratio_denominator: str | None = None
    days: str | None = None
    risk_level: str | None = None
    extra_required: tuple[str, ...] = field(default=())

    def required_columns(self) -> list[str]:
        cols = [self.record_id, self.balance]
        for c in (self.ratio_denominator, self.days, self.risk_level):
            if c:
                cols.append(c)
        if self.label != "value_in" and self.label_column:
            cols.append(self.label_column)
        return cols + list(self.extra_required)


BANK_DEBT_MAPPING = SourceMapping(
    source=BANK_DEBT,
    table="bank_recoveries",
    record_id="id",
    balance="expected_recovery_amount",
    label_column="actual_recovery_amount",
    label="positive_amount",
)

COLLECTIONS_MAPPING = SourceMapping(
    source=COLLECTIONS,
    table="collection_accounts",
    record_id="customer_id",
    balance="outstanding_amount",
    label_column="payment_status",
    label="value_in",
    paid_values=("Paid",),
    ratio_denominator="loan_amount",
    days="days_past_due",
    risk_level="risk_level",
)

INVOICE_DELAY_MAPPING = SourceMapping(
    source=INVOICE_DELAY,
    table="invoice_delays",
    record_id="cust_num",
    balance="amount",
    label_column="delay_flag",
    label="zero_flag",
)

SYNTHETIC_BANKING_MAPPING = SourceMapping(
    source=SYNTHETIC_BANKING,
    table="bank_loans",
    record_id="customer_id",
    balance="outstanding_balance",
    label_column="loan_status",
    label="value_in",
    paid_values=("Closed",),
    ratio_denominator="loan_amount",
    days="days_past_due",
)

MAIN_MAPPINGS = (BANK_DEBT_MAPPING, COLLECTIONS_MAPPING, INVOICE_DELAY_MAPPING)
DRAFT_MAPPINGS = MAIN_MAPPINGS + (SYNTHETIC_BANKING_MAPPING,)


def _record_id(name: str) -> Column:
    """Ids as text; integer ids print as plain decimal digits."""
    return F.col(name).cast("string")


def _label(df: DataFrame, m: SourceMapping) -> Column:
    if m.label == "value_in":
        if m.label_column is None or m.label_column not in df.columns:
            return F.lit(None).cast("int")
        return F.coalesce(F.col(m.label_column).isin(*m.paid_values), F.lit(False)).cast("int")
    c = F.col(m.label_column)
    if m.label == "positive_amount":
        return F.when(c.isNull(), F.lit(None)).when(c > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")
    if m.label == "zero_flag":
        return F.when(c.isNull(), F.lit(None)).when(c == 0, F.lit(1)).otherwise(F.lit(0)).cast("int")
    raise ValueError(f"unknown label rule {m.label!r}")


def standardize(df: DataFrame, m: SourceMapping) -> DataFrame:
    """Project one source onto the modelling layout (one row per input row)."""
    missing = [c for c in m.required_columns() if c not in df.columns]
    if missing:
        raise ValueError(f"source {m.source}: missing mapped columns: {', '.join(missing)}")
    if m.ratio_denominator:
        ratio = safe_ratio(m.balance, m.ratio_denominator)
    else:
        ratio = F.lit(1.0)
    if m.risk_level:
        flag = F.coalesce(F.lower(F.col(m.risk_level)).isin(*HIGH_RISK_LEVELS), F.lit(False)).cast("int")
    else:
        flag = F.lit(None).cast("int")
    days = F.col(m.days).cast("int") if m.days else F.lit(None).cast("int")
    return df.select(
        F.lit(m.source).alias("source"),
        _record_id(m.record_id).alias("record_id"),
        _label(df, m).alias("outcome_repaid"),
        F.col(m.balance).cast(MONEY).alias("balance_amount"),
        ratio.cast("double").alias("debt_ratio"),
        days.alias("days_past_due"),
        flag.alias("risk_flag"),
    )


def standardize_bank_debt(df: DataFrame) -> DataFrame:
    return standardize(df, BANK_DEBT_MAPPING)


def standardize_collections(df: DataFrame) -> DataFrame:
    return standardize(df, COLLECTIONS_MAPPING)


def standardize_invoice_delay(df: DataFrame) -> DataFrame:
    return standardize(df, INVOICE_DELAY_MAPPING)


def standardize_synthetic_banking(df: DataFrame) -> DataFrame:
    return standardize(df, SYNTHETIC_BANKING_MAPPING)


def empty_modeling_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], MODELING_SCHEMA)


def combine_sources(
    spark: SparkSession,
    loaders: Sequence[tuple[str, Callable[[], DataFrame]]],
) -> DataFrame:
    """Union by name of standardised sources; failing sources are skipped.

    Each loader returns a standardised frame. A loader that raises (missing
    table, unmapped column) is skipped with a warning naming its source.
    With nothing left the result is an empty, typed modelling table.
    """
    parts = []
    for name, loader in loaders:
        try:
            part = loader()
            parts.append(part.select(*MODELING_COLUMNS))
        except (AnalysisException, ValueError, FileNotFoundError) as exc:
            message = f"skipping source {name}: {exc}"
            log.warning(message)
            warnings.warn(message, stacklevel=2)
    if not parts:
        return empty_modeling_table(spark)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def labeled_rows(modeling: DataFrame, sources: Sequence[str] | None = TRAINING_SOURCES) -> DataFrame:
    """Rows with a label, from the given sources (all sources when None)."""
    rows = modeling.where(F.col("outcome_repaid").isNotNull())
    if sources is not None:
        rows = rows.where(F.col("source").isin(*sources))
    return rows
