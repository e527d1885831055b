"""Ledger files taken in as they arrive: good ones are merged, broken ones set aside with what is wrong with them.

The stream carries file names, not rows, so a checkpoint remembers which
files were taken in, and a backlog is worked off in steps of bounded size.
All files of a step are checked together: files with the same header are
read as one table, and one pass counts the cells that do not fit, per file.
"""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from duebook.schemas import DEBTOR_LEDGER_SCHEMA
from duebook.sources.csv_io import check_delivered_files
from duebook.streaming.ledger_stream import LedgerUpsert

FILES = "path string, modificationTime timestamp, length long, content binary"
REPORT = "file string, n_rows long, accepted boolean, bad_columns string"


class LedgerFileIntake:
    """Merges delivered CSV files into ``ledger``.

    Under ``root``, ``report`` gets a row per file and ``rejected`` the
    unchanged content of the broken ones. Both are written per step under its
    number, and a step that is repeated after a stop replaces its own.
    """

    def __init__(self, spark: SparkSession, ledger: LedgerUpsert, root: str, files_at_once: int = 100):
        self.spark, self.ledger, self.root, self.files_at_once = spark, ledger, root, files_at_once

    def _take(self, arrived: DataFrame, step: int) -> None:
        # At most ``files_at_once`` names.
        files = [row[0] for row in arrived.collect()]
        if not files:
            return
        report, good = check_delivered_files(self.spark, files, DEBTOR_LEDGER_SCHEMA)
        broken = [name for name, _, bad in report if bad]
        if good is not None:
            self.ledger.merge(good, step)
        if broken:
            kept = self.spark.read.format("binaryFile").load([unquote(name) for name in broken])
            kept.select(F.col("path").alias("file"), "content").write.mode("overwrite").parquet(os.path.join(self.root, "rejected", f"step={step}"))
        rows = [(name, n, not bad, ", ".join(sorted(bad)) or None) for name, n, bad in report]
        table = self.spark.createDataFrame(rows, REPORT).coalesce(1)
        table.write.mode("overwrite").parquet(os.path.join(self.root, "report", f"step={step}"))

    def start(self, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Takes in every file below ``folder``, now and, unless ``available_now``, as more arrive.

        Files without any content are passed over.
        """
        arrivals = (
            self.spark.readStream.format("binaryFile")
            .schema(FILES)
            .option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.csv")
            .option("maxFilesPerTrigger", self.files_at_once)
            .load(folder)
            .select("_metadata.file_path")
        )
        writer = arrivals.writeStream.foreachBatch(self._take).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def report(self) -> DataFrame:
        """file, n_rows, accepted, bad_columns of every file so far."""
        try:
            return self.spark.read.schema(REPORT).parquet(os.path.join(self.root, "report")).select("file", "n_rows", "accepted", "bad_columns")
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], REPORT)
            raise
