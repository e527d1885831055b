"""Dropping lines that many documents repeat, with an index of line hashes that grows batch by batch.

The index is a set of runs: tables of (line hash, number of documents,
greatest document id), each sorted by hash. Documents are taken in batches.
A new batch is merged against the runs and leaves out the lines they have
settled: those already found often enough, in a document that keeps them. The
rest becomes a run of its own. When a level has ``FANOUT`` runs, they are
merged into one run of the next level, so a line is rewritten only a few times
however many batches there are.

Everything is DataFrame functions; texts are never sent to Python.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.common import written
from duebook.sources.workspace import job_folder

FANOUT = 3
HASH = ["hash", "check"]
_BLANKS = " \t\n\x0b\x0c\r"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def small_letters(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all other characters as they are."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, _CAPITALS, _SMALL))


def line_hashes(docs: DataFrame, least_length: int) -> DataFrame:
    """(doc_id, version, at, hash, check): the lines whose keys have ``least_length`` characters or more.

    ``at`` is the line's place in the text and ``version`` a hash of that
    text, which tells rows with the same id apart. A line's key is the line without white space at its ends, A-Z lower-cased.
    Two independent 64-bit hashes stand for it.
    """
    split = F.posexplode(F.split(small_letters(F.col("text")), "\n", -1)).alias("at", "line")
    lines = docs.select("doc_id", F.xxhash64("text").alias("version"), split)
    key = F.btrim("line", F.lit(_BLANKS))
    keys = lines.where(F.octet_length("line") >= least_length).select("doc_id", "version", "at", key.alias("key"))
    hashes = [F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check")]
    return keys.where(F.length("key") >= least_length).select("doc_id", "version", "at", *hashes)


@dataclass
class LineRuns:
    """The index: paths of its runs by level, the newest last."""

    spark: SparkSession
    least_documents: int
    folder: str
    levels: list[list[str]] = field(default_factory=list)
    written_runs: int = 0

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("hash long, check long, documents long, keeper long").parquet(*paths)

    def _write(self, run: DataFrame) -> str:
        path = os.path.join(self.folder, f"run-{self.written_runs}")
        self.written_runs += 1
        run.select(*HASH, "documents", "keeper").sortWithinPartitions(*HASH).write.parquet(path)
        return path

    def merged(self) -> DataFrame | None:
        """One row per line of all runs; None before the first batch."""
        paths = [path for level in self.levels for path in level]
        return _summed(self._read(paths)) if paths else None

    def add(self, lines: DataFrame) -> None:
        """Adds a batch of ``line_hashes``; every document must come in one batch.

        A line that the runs have settled is left out: it has enough documents
        and none of this batch would keep it. Batches from the greatest id
        down therefore add the least.
        """
        # The same line twice in a document counts once: its first place stands for it.
        once = lines.groupBy(*HASH, "doc_id").agg(F.lit(1).alias("one"))
        batch = once.groupBy(*HASH).agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        known = self.merged()
        if known is not None:
            settled = known.where(F.col("documents") >= self.least_documents)
            batch, settled = batch.alias("new"), settled.alias("old")
            same = [F.col(f"new.{c}") == F.col(f"old.{c}") for c in HASH]
            batch = batch.join(settled, [*same, F.col("new.keeper") < F.col("old.keeper")], "left_anti")
        self._add_run(self._write(batch), 0)

    def _add_run(self, path: str, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == FANOUT:
            merged = self._write(_summed(self._read(self.levels[level])))
            self.levels[level] = []
            self._add_run(merged, level + 1)


def _summed(runs: DataFrame) -> DataFrame:
    return runs.groupBy(*HASH).agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))


def drop_repeated_lines(docs: DataFrame, least_length: int = 40, least_documents: int = 5, batches: int = 4) -> DataFrame:
    """``docs`` without lines that ``least_documents`` documents share, and with ``n_lines`` and ``n_dropped``.

    A shared line stays in the document with the greatest id that holds it,
    every time it occurs there. Lines whose key (see ``line_hashes``) is
    shorter than ``least_length`` always stay. A null text becomes an empty
    one, which is one empty line. Rows with the same id count as one document;
    a row without an id keeps all its lines and counts
    for none. Columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    cuts = texts.select(F.percentile_approx("doc_id", [k / batches for k in range(1, batches)], 1000)).first()[0] or []
    number = sum([(F.col("doc_id") <= F.lit(cut)).cast("int") for cut in cuts], F.lit(0))
    path = job_folder(spark, "line-hashes")
    line_hashes(texts, least_length).withColumn("batch", number).write.partitionBy("batch").parquet(path)
    schema = "doc_id long, version long, at int, hash long, check long, batch int"
    lines = spark.read.schema(schema).parquet(path)

    runs = LineRuns(spark, least_documents, job_folder(spark, "line-runs"))
    for batch in range(len(cuts) + 1):
        runs.add(lines.where(F.col("batch") == batch))
    shared = written(runs.merged().where(F.col("documents") >= least_documents), "shared-lines")

    dropped = lines.join(shared, HASH).where(F.col("doc_id") < F.col("keeper"))
    dropped = dropped.groupBy(F.col("doc_id").alias("of"), "version").agg(F.collect_set("at").alias("dropped"))
    # The rows travel in one column, so none of their names can clash with those added here.
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct(*others).alias("doc"), F.split(text, "\n", -1).alias("lines"), F.xxhash64(text).alias("own"))
    rows = rows.join(dropped, (F.col("doc.doc_id") == F.col("of")) & (F.col("own") == F.col("version")), "left")
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.transform(places, lambda i: F.get("lines", i)))
    found = {
        "text": F.array_join(kept, "\n"),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long"),
    }
    order = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    named = [found["text"].alias("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in order]
    return rows.select(*named, found["n_lines"].alias("n_lines"), found["n_dropped"].alias("n_dropped"))
