"""Readers for the portfolio tables.

Tables live as ``<folder>/<name>.parquet``. Readers check the column
contract against the file's own schema first (so a missing column is
reported by name rather than silently read as nulls), then project and cast
to the declared schema by name. Nothing is inferred and nothing is scanned
until an action runs; Catalyst prunes unused columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duebook.schemas import TABLE_SCHEMAS
from duebook.sources.contracts import validate_schema
from duebook.sources.csv_io import read_delivered_csv

log = logging.getLogger(__name__)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as stored."""
    return spark.read.parquet(table_path(folder, name))


def read_input(
    spark: SparkSession, folder: str, name: str, fmt: str = "parquet", contract: Sequence[tuple[str, str]] | None = None
) -> DataFrame:
    """The table as delivered: ``<folder>/<name>.parquet`` as stored, or ``<name>.csv`` with its declared types.

    A CSV table must satisfy ``contract``; without one it has those declared
    columns that the delivery has.
    """
    if fmt == "parquet":
        return read_table(spark, folder, name)
    if name not in TABLE_SCHEMAS:
        raise ValueError(f"the columns of {name} are not declared; deliver it as Parquet")
    return read_delivered_csv(spark, os.path.join(folder, f"{name}.csv"), TABLE_SCHEMAS[name], contract)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types.

    Columns the frame lacks raise; extra columns are dropped.
    """
    cols = []
    for field in schema.fields:
        if field.name not in df.columns:
            raise ValueError(f"column {field.name!r} is missing")
        c = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_declared(
    spark: SparkSession,
    folder: str,
    name: str,
    contract: Sequence[tuple[str, str]] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read a table, check its contract, and conform it to its declared schema."""
    df = read_table(spark, folder, name)
    if contract is not None:
        validate_schema(df, contract, name)
    return conform(df, schema or TABLE_SCHEMAS[name])


def load_validated(
    df: DataFrame,
    contract: Sequence[tuple[str, str]],
    df_name: str,
    date_cols: Sequence[str] = ("billing_month",),
    observation: Observation | None = None,
    report: bool = False,
) -> DataFrame:
    """Make the listed date columns dates (where present), then check the contract.

    Rows are returned unchanged, repeats and nulls kept. The column count is
    logged at once. ``report=True`` also counts and logs the rows now (for
    Parquet the count comes from file footers); alternatively pass an
    ``Observation`` to have the row count recorded by the first action on
    the result, without an extra pass over the data.
    """
    for c in date_cols:
        # Other types are no dates: the contract names them.
        if c in df.columns and isinstance(df.schema[c].dataType, (T.StringType, T.TimestampType, T.TimestampNTZType)):
            df = df.withColumn(c, F.to_date(F.col(c)))
    validate_schema(df, contract, df_name)
    if report:
        log.info("%s: %d rows, %d columns", df_name, df.count(), len(df.columns))
    else:
        log.info("%s: %d columns", df_name, len(df.columns))
    if observation is not None:
        df = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    return df
