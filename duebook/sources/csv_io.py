"""CSV scan and sink, for exchanging tables with spreadsheet-style tools.

The scan reads a headed file whose empty and ``NA`` cells are missing and
trims whitespace around unquoted cells. Pass a schema wherever the
layout is known: inference reads the data an extra time. The sink
quotes with ``"`` and keeps multi-line cells (such
as email drafts) intact; read those back with ``multi_line=True``.

``read_delivered_csv`` is for tables that others deliver: it finds columns
by header name, checks every cell against the table's contract and names
the columns that break it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duebook.sources.contracts import ContractError
from duebook.sources.workspace import publish

_WRITTEN_AS = {T.DateType: r"^\d{4}-\d{2}-\d{2}$", T.BooleanType: "^(?i)(true|false|t|f)$"}
"""How cells of a type are spelled, where Spark's own casts accept more than that."""

SOURCE_FILE = "_source_file"
"""Column with the file that a row came from."""


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    reader = (
        spark.read.option("header", True)
        .option("nullValue", "NA")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("multiLine", multi_line)
    )
    if schema is not None:
        # A reader schema binds by position; enforce the header instead.
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def _typed(name: str, dtype: T.DataType) -> Column:
    """A text cell as ``dtype``; null where it does not fit."""
    cell = F.col(f"`{name}`")
    spelling = _WRITTEN_AS.get(type(dtype))
    return F.when(cell.rlike(spelling), cell.try_cast(dtype)) if spelling else cell.try_cast(dtype)


def _by_header(spark: SparkSession, path: str | list[str]) -> list[list[str]]:
    """The files at ``path``, those with the same header line together; empty files are left out."""
    lines = spark.read.text(path).where("_metadata.file_block_start = 0")
    lines = lines.select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"))
    # Numbers can be aggregated in place; text would have every line sorted in memory first.
    headers = lines.groupBy("file").agg(F.min_by(F.xxhash64("value"), "at").alias("header"))
    groups = headers.groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    return [sorted(map(unquote, row["files"])) for row in groups]


def _cells(spark: SparkSession, paths: str | list[str], names: list[str], multi_line: bool, partial: bool) -> DataFrame:
    """The named columns of files with one header, as text; null where a cell is empty or ``NA``."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
    header = reader.csv(paths).columns
    missing = [name for name in names if name not in header]
    if missing and not partial:
        raise ContractError(f"{paths}: missing required columns: {', '.join(missing)}")
    layout = T.StructType([T.StructField(name, T.StringType()) for name in header])
    cells = reader.schema(layout).option("enforceSchema", False).csv(paths)
    trimmed = {name: F.trim(F.col(f"`{name}`"), F.lit(" \t")) for name in names if name in header}
    named = [F.when(~c.isin("", "NA"), c).alias(n) for n, c in trimmed.items()]
    return cells.select(*named, F.col("_metadata.file_path").alias(SOURCE_FILE))


def read_delivered_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    contract: Sequence[tuple[str, str]] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Headed CSV, one file or a folder of them, as the contract's columns with the types of ``schema``.

    Spaces and tabs around a cell are removed; a cell then empty or ``NA`` is
    null. Each file may have its columns in its own order, with others
    between them. Raises naming every missing column, or else every column
    with a cell that does not fit; the cells are checked in one pass. Without
    a contract, the columns of ``schema`` that all files have are read. A file
    whose cells may hold line breaks is read by one task: deliver large tables
    as several files, or pass ``multi_line=False``.
    """
    names = [name for name, _ in contract] if contract is not None else schema.names
    groups = _by_header(spark, path)
    parts = [_cells(spark, files, names, multi_line, contract is None) for files in groups if len(groups) > 1]
    parts = parts or [_cells(spark, path, names, multi_line, contract is None)]
    names = [name for name in names if all(name in part.columns for part in parts)]
    cells = reduce(DataFrame.unionByName, [part.select(*names) for part in parts])
    typed = {name: _typed(name, schema[name].dataType) for name in names}
    misfits = cells.agg(*[F.count_if(F.col(n).isNotNull() & typed[n].isNull()).alias(n) for n in names]).first()
    wrong = [f"{name} ({misfits[name]} cells)" for name in names if misfits[name]]
    if wrong:
        raise ContractError(f"{path}: cells that do not fit the column's type: {', '.join(wrong)}")
    return cells.select(*[typed[name].alias(name) for name in names])


def check_delivered_files(
    spark: SparkSession, files: list[str], schema: T.StructType, multi_line: bool = True
) -> tuple[list[tuple[str, int, list[str]]], DataFrame | None]:
    """Checks headed CSV files one by one; returns (file, rows, bad columns) of each, and the rows of the good ones.

    Bad columns are those of ``schema`` that the file lacks, or else those
    with a cell that does not fit. Names are as ``_metadata.file_path`` gives
    them. Meant for a bounded number of files at a time.
    """
    found, good = {}, []
    for group in _by_header(spark, [unquote(file) for file in files]):
        cells = _cells(spark, group, schema.names, multi_line, partial=True)
        missing = [name for name in schema.names if name not in cells.columns]
        typed = {} if missing else {name: _typed(name, schema[name].dataType) for name in schema.names}
        misfits = [F.count_if(F.col(n).isNotNull() & c.isNull()).alias(n) for n, c in typed.items()]
        for row in cells.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("_n"), *misfits).collect():
            found[row[SOURCE_FILE]] = (row["_n"], missing or [name for name in typed if row[name]])
        # A file with a header and no rows shows up only here.
        found |= {file: (0, missing) for file in files if unquote(file) in group and file not in found}
        whole = [file for file in group if not any(bad for name, (_, bad) in found.items() if unquote(name) == file)]
        if whole and not missing:
            cells = _cells(spark, whole, schema.names, multi_line, partial=False)
            good.append(cells.select(*[c.alias(name) for name, c in typed.items()]))
    report = [(file, *found.get(file, (0, list(schema.names)))) for file in files]
    return report, reduce(DataFrame.unionByName, good) if good else None


def csv_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV into a new folder ``path``.

    Values are written exactly (no trimming) and every field is quoted, so
    padding inside a value survives a later trimming scan.
    """
    (
        df.write.option("header", True)
        .option("escape", '"')
        .option("quoteAll", True)
        .option("nullValue", "NA")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Makes ``df`` the current table at ``path``, as Parquet or headed CSV; returns the folder with its files."""
    if fmt not in ("csv", "parquet"):
        raise ValueError(f"unknown output format {fmt!r}")
    write = (lambda folder: csv_sink(df, folder)) if fmt == "csv" else df.write.parquet
    return publish(df.sparkSession, path, write)
