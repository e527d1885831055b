"""Structured Streaming jobs over arriving ledger records, questions and accounts.

Sources are file streams: each new Parquet file landing in a folder is a
delivery. Progress lives in a checkpoint folder, so a stopped job restarts
where it left off; outputs go to exactly-once file sinks or to idempotent
``foreachBatch`` writes keyed by the batch id, so a replayed batch never
double counts.

* ``critical_alert_stream`` - each alerted record once, deduplicated on
  (debtor_id, received_at) in the state store.
* ``monthly_pnl_stream`` - running net profit per billing month; the state
  is one row per month, so it stays small however late records arrive.
* ``question_answer_stream`` - answers against ledger aggregates computed
  once and broadcast as one row.
* ``start_new_account_scores`` - scores each arriving account with a saved
  model.
* ``LedgerUpsert`` - a keyed table kept current by adding each batch's
  records, newest ``received_at`` winning.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from duebook.functions.columns import literal_columns, money_sum
from duebook.operators.ledger import (
    guarded_registry_join,
    latest_versions,
    net_profit_col,
    registry_by_debtor,
    unified_ledger,
)
from duebook.operators.model import RepaymentModel
from duebook.operators.questions import answer_facts, answer_with_facts
from duebook.operators.ranking import score_new_accounts
from duebook.schemas import MASTER_LEDGER_CONTRACT
from duebook.sources.contracts import validate_schema
from duebook.sources.csv_io import SOURCE_FILE

log = logging.getLogger(__name__)

ALERT_COLUMNS = ("debtor_id", "received_at", "debtor_name", "remaining_balance", "days_past_due", "risk_tier")
LEDGER_RECORD_COLUMNS = (
    "debtor_id",
    "debtor_name",
    "billing_month",
    "original_debt",
    "amount_paid",
    "cost_to_acquire",
    "received_at",
)


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (optionally one name pattern)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def critical_alert_stream(records: DataFrame, registry_by_id: DataFrame, as_of, rate=1, dedup_horizon: str | None = None) -> DataFrame:
    """Alerted records, each (debtor_id, received_at) once.

    Records are derived exactly as in the unified ledger (stream-static
    join to the per-id registry, failing on a duplicated match). Without a
    horizon the dedup state keeps every alerted key, which is exact for any
    lateness; with ``dedup_horizon`` (e.g. ``"30 days"``) keys are dropped
    once the ``received_at`` watermark passes them, bounding the state for
    sources that re-deliver within that horizon.
    """
    master = records.select(*LEDGER_RECORD_COLUMNS)
    derived = unified_ledger(master, registry_by_id, rate=rate, as_of=as_of, keep=("received_at",))
    alerts = derived.where(F.col("critical_alert")).select(*ALERT_COLUMNS)
    if dedup_horizon:
        return alerts.withWatermark("received_at", dedup_horizon).dropDuplicatesWithinWatermark(
            ["debtor_id", "received_at"]
        )
    return alerts.dropDuplicates(["debtor_id", "received_at"])


def monthly_pnl_stream(records: DataFrame, registry_by_id: DataFrame) -> DataFrame:
    """Running net profit per billing month over every arriving record.

    The registry adds no figure, but a record that matches several of its
    rows fails the batch, as it fails every report on the ledger.
    """
    joined = guarded_registry_join(records.select(*LEDGER_RECORD_COLUMNS), registry_by_id)
    return joined.select("billing_month", net_profit_col().alias("net_profit")).groupBy("billing_month").agg(
        money_sum("net_profit").alias("total_net_profit")
    )


def _pnl_result(totals: DataFrame) -> DataFrame:
    return totals.select(
        "billing_month",
        "total_net_profit",
        F.when(F.col("total_net_profit") >= 0, F.lit("Profit")).otherwise(F.lit("Loss")).alias("result"),
    )


def start_monthly_pnl(
    records: DataFrame, registry_by_id: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``out_path`` holding the current monthly table.

    Complete output mode hands each batch the whole (small, per-month)
    result, which replaces the table; replaying a batch writes the same
    table again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        _pnl_result(batch).write.mode("overwrite").parquet(out_path)

    writer = monthly_pnl_stream(records, registry_by_id).writeStream.outputMode("complete").foreachBatch(write)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_file_sink(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to an exactly-once Parquet sink."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def question_answer_stream(questions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Answers to arriving questions against a fixed ledger, aggregated once.

    The ledger's answer figures are one row; it is computed before the
    stream starts, so micro-batches never rescan the ledger.
    """
    return answer_with_facts(questions, literal_columns(answer_facts(ledger)))


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType, files_at_once: int = 100) -> DataFrame:
    """The files of the table ``<folder>/<name>.parquet`` as a stream, with the file each row came from.

    The path is a pattern that only this table's name matches, because a
    stream's path must otherwise be a folder: it finds a table stored as one
    file as well as one stored as a folder of part files. A backlog is worked
    off in batches of at most ``files_at_once`` files, so a batch's names and the
    check of its files stay bounded.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_at_once).parquet(f"{folder}/{name}.parque[t]")
    return stream.select("*", F.col("_metadata.file_path").alias(SOURCE_FILE))


def check_arrivals(batch: DataFrame, contract: Sequence[tuple[str, str]], name: str) -> None:
    """Fail a batch if a file it came from breaks the contract, naming the columns.

    A stream reads every file under the schema it was started with, which
    hides missing columns, so each file's own schema is checked. Batches
    without ``SOURCE_FILE`` are checked by their columns alone.
    """
    if SOURCE_FILE not in batch.columns:
        validate_schema(batch, contract, name)
        return
    for row in batch.select(SOURCE_FILE).distinct().collect():
        validate_schema(batch.sparkSession.read.parquet(row[0]), contract, f"{name}, file {row[0]}")


def start_new_account_scores(
    batches: DataFrame, model: RepaymentModel, as_of, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Score arriving new accounts into ``out_path``, one folder per batch; a replayed batch replaces its own.

    A batch with a file that breaks the master-ledger contract fails before anything is scored.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        check_arrivals(batch, MASTER_LEDGER_CONTRACT, f"new accounts batch {batch_id}")
        scores = score_new_accounts(batch.drop(SOURCE_FILE), model, as_of=as_of)
        scores.write.mode("overwrite").parquet(os.path.join(out_path, f"batch={batch_id}"))

    writer = batches.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


class LedgerUpsert:
    """A unified-ledger table keyed by debtor, kept current batch by batch.

    Layout under ``root``: one folder per merged batch and a commit log
    (``_commits``) of finished ones. A batch adds its own newest record per
    debtor, so a merge costs as much as the batch, not as the table; reading
    keeps the record with the greatest ``received_at``. Every
    ``compact_every`` merges the whole table is written in one piece, and
    reads start from there.

    Versions are numbered by the table itself, so a stream restarted with a
    new checkpoint goes on after the last one. A replayed batch adds records
    that are already there: equal ``received_at`` means the same record, and
    reading keeps one.
    """

    def __init__(self, spark: SparkSession, root: str, registry_by_id: DataFrame, as_of, rate=1, compact_every: int = 20):
        self.spark = spark
        self.root = root
        self.registry_by_id = registry_by_id
        self.as_of = as_of
        self.rate = rate
        self.compact_every = compact_every

    @property
    def _commits(self) -> str:
        return os.path.join(self.root, "_commits")

    def _state(self) -> tuple[int, int] | None:
        """The newest committed version and the newest whole one, or None.

        One aggregate over the commit log, so two numbers reach the driver.
        Only a missing log means "no versions"; any other read error is
        raised, so a storage problem never starts the table over.
        """
        try:
            commits = self.spark.read.parquet(self._commits)
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        latest, whole = commits.agg(F.max("version"), F.max(F.when(F.col("whole"), F.col("version")))).first()
        return None if latest is None else (int(latest), int(whole or 0))

    def _write(self, rows: DataFrame, version: int, whole: bool) -> None:
        rows.write.mode("overwrite").parquet(os.path.join(self.root, f"v{version:012d}"))
        commit = self.spark.createDataFrame([(version, whole)], "version long, whole boolean")
        commit.write.mode("append").parquet(self._commits)

    def current(self) -> DataFrame | None:
        """The table as of the last commit: per debtor the newest record of the whole version and what came after."""
        state = self._state()
        if state is None:
            return None
        latest, whole = state
        folders = [os.path.join(self.root, f"v{version:012d}") for version in range(whole, latest + 1)]
        return latest_versions(self.spark.read.parquet(*folders))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one batch of ledger records; an empty batch changes nothing."""
        check_arrivals(batch, MASTER_LEDGER_CONTRACT, f"ledger batch {batch_id}")
        if batch.isEmpty():
            return
        newest = latest_versions(batch.select(*LEDGER_RECORD_COLUMNS))
        derived = unified_ledger(newest, self.registry_by_id, rate=self.rate, as_of=self.as_of, keep=("received_at",))
        state = self._state()
        version = 0 if state is None else state[0] + 1
        self._write(derived, version, whole=state is None)
        if state is not None and version - state[1] >= self.compact_every:
            self._write(self.current(), version + 1, whole=True)
        log.info("ledger upsert: batch %d committed as version %d", batch_id, version)

    def table(self) -> DataFrame:
        current = self.current()
        if current is None:
            raise ValueError(f"no committed version under {self.root}")
        return current

    def start(self, records: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = records.writeStream.foreachBatch(self.merge).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()


def persisted_registry(registry: DataFrame) -> DataFrame:
    """The per-id registry, persisted for reuse by every micro-batch."""
    return registry_by_debtor(registry).persist(StorageLevel.MEMORY_AND_DISK)
