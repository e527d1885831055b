"""Shared inputs of the ready-made queries: declared reads and the unified ledger.

The queries fix the reporting date and currency so that their results are
repeatable; the operators themselves default to today and rate 1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from duebook.operators.ledger import unified_ledger
from duebook.operators.training import (
    BANK_DEBT_MAPPING,
    COLLECTIONS_MAPPING,
    DRAFT_MAPPINGS,
    INVOICE_DELAY_MAPPING,
    MAIN_MAPPINGS,
    SourceMapping,
    combine_sources,
    labeled_rows,
    standardize,
)
from duebook.schemas import MASTER_LEDGER_CONTRACT, RISK_REGISTRY_CONTRACT
from duebook.sources.tables import read_declared, read_input, read_table

REPORT_AS_OF = dt.date(2027, 1, 1)
"""Reporting date of the ready-made queries (ages are counted up to it)."""

REPORTING_RATE = 16.5
"""Conversion rate of the batch run into the reporting currency."""


def ledger_input(spark: SparkSession, folder: str) -> DataFrame:
    return read_declared(spark, folder, "debtor_ledger", MASTER_LEDGER_CONTRACT)


def registry_input(spark: SparkSession, folder: str) -> DataFrame:
    return read_declared(spark, folder, "risk_registry", RISK_REGISTRY_CONTRACT)


def questions_input(spark: SparkSession, folder: str) -> DataFrame:
    return read_declared(spark, folder, "portfolio_questions")


def unified(
    spark: SparkSession, folder: str, rate=1, as_of=REPORT_AS_OF, debtors: DataFrame | None = None, fmt: str = "parquet"
) -> DataFrame:
    """The unified ledger of ``folder``'s ledger and registry, or only the rows of ``debtors``."""
    if fmt == "parquet":
        master, registry = ledger_input(spark, folder).drop("received_at"), registry_input(spark, folder)
    else:
        master = read_input(spark, folder, "debtor_ledger", fmt, MASTER_LEDGER_CONTRACT)
        registry = read_input(spark, folder, "risk_registry", fmt, RISK_REGISTRY_CONTRACT)
    return unified_ledger(master, registry, rate=rate, as_of=as_of, debtors=debtors)


def standardized_source(spark: SparkSession, folder: str, mapping: SourceMapping) -> DataFrame:
    return standardize(read_table(spark, folder, mapping.table), mapping)


def _fully_mapped(spark: SparkSession, folder: str, mapping: SourceMapping, fmt: str) -> DataFrame:
    """A standardised source that has its label column too; ``standardize`` alone would leave it unlabelled."""
    table = read_input(spark, folder, mapping.table, fmt)
    if mapping.label_column and mapping.label_column not in table.columns:
        raise ValueError(f"column {mapping.label_column!r} is missing")
    return standardize(table, mapping)


def modeling_table(spark: SparkSession, folder: str, mappings=MAIN_MAPPINGS, fmt: str = "parquet") -> DataFrame:
    """Union of the standardised sources; a source that lacks a mapped column is skipped with a warning."""
    loaders = [(m.source, (lambda m=m: _fully_mapped(spark, folder, m, fmt))) for m in mappings]
    return combine_sources(spark, loaders)


def training_rows(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    return labeled_rows(modeling_table(spark, folder, fmt=fmt))


def draft_modeling_table(spark: SparkSession, folder: str) -> DataFrame:
    return modeling_table(spark, folder, DRAFT_MAPPINGS)


__all__ = [
    "BANK_DEBT_MAPPING",
    "COLLECTIONS_MAPPING",
    "INVOICE_DELAY_MAPPING",
    "REPORT_AS_OF",
    "REPORTING_RATE",
    "draft_modeling_table",
    "ledger_input",
    "modeling_table",
    "questions_input",
    "registry_input",
    "standardized_source",
    "training_rows",
    "unified",
]
