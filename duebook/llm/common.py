"""Reading tables, cutting lineage and choosing labelled samples for the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.sources.workspace import job_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``, through Spark's own readers only."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder in shared storage and read back.

    Later stages then start from files every executor can read, so losing an
    executor repeats only the tasks it was running.
    """
    path = job_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column | str, folds: int = 5) -> Column:
    """True for the ids kept away from every fit: CRC-32 of the id's text divisible by ``folds``."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == 0, F.lit(False))


def labelled_sample(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled (doc_id, y), in the order of a hash of the id, none of them held out.

    Rows without an id or a label teach nothing and are left out. The bound
    keeps the fit's cost the same however many labels there are.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("y")).where(
        F.col("doc_id").isNotNull() & F.col("y").isin(0, 1) & ~held_out("doc_id")
    )
    return usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def sample_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """(text, y) of a sample of bounded size, which is small enough to broadcast."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(sample), "doc_id").select("text", "y")
