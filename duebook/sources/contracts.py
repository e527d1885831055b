"""Open column contracts: check a DataFrame's columns and types by name.

A contract lists (column, type word). The check is open, like the original
application's: extra columns pass, order is ignored, any number type
satisfies both ``integer`` and ``numeric``, and nullability and key
uniqueness are not part of it. Only the schema is inspected, so checking
costs no Spark job.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger(__name__)

_NUMBER_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.DecimalType,
    T.FloatType,
    T.DoubleType,
)

_ACCEPTS = {
    "integer": _NUMBER_TYPES,
    "numeric": _NUMBER_TYPES,
    "character": (T.StringType, T.VarcharType, T.CharType),
    "Date": (T.DateType,),
    "logical": (T.BooleanType,),
}


class ContractError(ValueError):
    """A table does not satisfy its column contract."""


def type_fits(word: str, dtype: T.DataType) -> bool:
    """Whether a Spark type satisfies a contract type word."""
    try:
        accepted = _ACCEPTS[word]
    except KeyError as exc:
        raise ValueError(f"unknown contract type word {word!r}") from exc
    return isinstance(dtype, accepted)


def check_schema(schema: T.StructType, contract: Sequence[tuple[str, str]]) -> list[tuple[str, str, str | None, str]]:
    """One (column, expected, actual, status) entry per contract column.

    status is ``ok``, ``missing`` or ``mismatch``; names match exactly.
    """
    by_name = {f.name: f.dataType for f in schema.fields}
    out = []
    for name, word in contract:
        dtype = by_name.get(name)
        if dtype is None:
            out.append((name, word, None, "missing"))
        else:
            status = "ok" if type_fits(word, dtype) else "mismatch"
            out.append((name, word, dtype.simpleString(), status))
    return out


def validate_schema(df: DataFrame, contract: Sequence[tuple[str, str]], df_name: str) -> DataFrame:
    """Raise naming every missing column, else every type mismatch.

    Returns ``df`` unchanged when it passes, so it chains with ``transform``.
    """
    report = check_schema(df.schema, contract)
    missing = [name for name, _, _, status in report if status == "missing"]
    if missing:
        raise ContractError(f"{df_name}: missing required columns: {', '.join(missing)}")
    mismatched = [(n, w, a) for n, w, a, status in report if status == "mismatch"]
    if mismatched:
        detail = "; ".join(f"{n} (expected {w}, got {a})" for n, w, a in mismatched)
        raise ContractError(f"{df_name}: column type mismatches: {detail}")
    log.info("%s: schema ok, %d columns", df_name, len(df.columns))
    return df


def schema_report(
    spark: SparkSession, tables: Iterable[tuple[str, DataFrame, Sequence[tuple[str, str]]]]
) -> DataFrame:
    """Report per (table, contract column) whether it exists with a fitting type.

    Columns: table_name, column_name, expected_type, actual_type, status.
    Built from schemas only; the result is one row per contract column.
    """
    rows = []
    for table_name, df, contract in tables:
        for name, word, actual, status in check_schema(df.schema, contract):
            rows.append((table_name, name, word, actual, status))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("expected_type", T.StringType()),
            T.StructField("actual_type", T.StringType()),
            T.StructField("status", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)
