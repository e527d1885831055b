"""Where jobs write their tables, checkpoints and saved models.

Jobs take an explicit output folder. The ready-made queries in
``duebook.plans`` need one too; they use a fresh folder under the shared
checkpoint directory the cluster names in ``spark.checkpoint.dir``. Only a
local-mode session without that setting gets a private temporary folder
(as in tests); on a cluster the setting is required, because a
machine-local folder would not be visible to the executors.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def _setting(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, setting a private one only in local mode."""
    sc = _context(spark)
    root = _setting(spark, _CHECKPOINT_KEY)
    if not root and sc is not None and sc.getCheckpointDir():
        root = os.path.dirname(sc.getCheckpointDir().rstrip("/"))
    if not root:
        master = _setting(spark, "spark.master") or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; jobs write their outputs and checkpoints there"
            )
        root = tempfile.mkdtemp(prefix="duebook-")
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "duebook", job, uuid.uuid4().hex)


def table_folder(spark: SparkSession, folder: str, table: str) -> str:
    """Where the ready-made queries keep ``table`` for the input tables of ``folder``: the same place on every run."""
    book = hashlib.sha256(folder.encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "duebook", "tables", book, table)


def _runs(spark: SparkSession, path: str) -> str | None:
    """The newest entry of a table's run list, ``<number> <folder>``; None before the first run."""
    try:
        return spark.read.text(f"{path}/_runs").agg(F.max("value")).first()[0]
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def current_path(spark: SparkSession, path: str) -> str:
    """The folder with the files of the last finished run of the table at ``path``."""
    newest = _runs(spark, path)
    if newest is None:
        raise FileNotFoundError(f"{path} holds no table")
    return f"{path}/{newest.split(' ')[1]}"


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """The Parquet table that ``replace_table`` last finished at ``path``."""
    return spark.read.parquet(current_path(spark, path))


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Gives ``write`` a new folder below ``path`` and names it the current one once it is complete.

    The run list only grows, by one short line a run. Whenever a job is
    stopped, readers find the whole earlier result or the whole new one.
    Earlier runs stay until their owner removes them; nothing here deletes.
    """
    newest = _runs(spark, path)
    number = int(newest.split(" ")[0]) + 1 if newest else 0
    run = f"run-{uuid.uuid4().hex}"
    write(f"{path}/{run}")
    spark.createDataFrame([(f"{number:012d} {run}",)], "value string").coalesce(1).write.mode("append").text(f"{path}/_runs")
    return f"{path}/{run}"


def replace_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Makes ``df`` the current table at ``path`` and reads it back; see ``publish``.

    The rows are computed and written once. With ``partition_by`` there is a
    folder per value, and a rebalance lets adaptive execution split a heavy
    one and merge small ones into evenly sized files.
    """

    def write(folder: str) -> None:
        if partition_by:
            df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(folder)
        else:
            df.write.parquet(folder)

    return df.sparkSession.read.schema(df.schema).parquet(publish(df.sparkSession, path, write))
