"""Running totals over very many ordered values, without putting them all in order in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_of(value: Column, edges: Column, n_edges: int) -> Column:
    """Number of edges strictly below ``value`` (edges sorted), by binary lifting."""
    steps = []
    s = 1
    while s <= n_edges:
        steps.append(s)
        s *= 2
    steps.reverse()
    return F.aggregate(
        F.array(*[F.lit(x) for x in steps]),
        F.lit(0),
        lambda acc, st: F.when(
            (acc + st <= F.size(edges)) & (F.element_at(edges, acc + st) < value), acc + st
        ).otherwise(acc),
    )


def running_totals(counts: DataFrame, value: str, columns: list[str], buckets: int = 1000) -> DataFrame:
    """``counts`` with ``<column>_to_here``: each column's sum over all rows whose ``value`` is not greater.

    ``counts`` has one row per value, none of them null, and is read three
    times, so hand in a checkpointed or written table. Values are cut into
    ``buckets`` at their quantiles. Sums over whole buckets are added to
    those within the bucket, so no task sees more than a bucket.
    """
    number = F.col(value).cast("double")
    edges = counts.agg(F.percentile_approx(number, [i / buckets for i in range(1, buckets)], 10000)).first()[0] or []
    edges = sorted({float(e) for e in edges})
    steps = F.array(*[F.lit(e) for e in edges]) if edges else F.array().cast("array<double>")
    dealt = counts.withColumn("_bucket", bucket_of(number, steps, max(1, len(edges))))
    # One row per bucket.
    whole = dealt.groupBy("_bucket").agg(*[F.sum(c).alias(c) for c in columns])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = whole.select("_bucket", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}_before") for c in columns])
    within = Window.partitionBy("_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    summed = dealt.withColumns({f"_{c}_within": F.sum(c).over(within) for c in columns}).join(F.broadcast(whole), "_bucket")
    return summed.select(*counts.columns, *[(F.col(f"_{c}_within") + F.col(f"_{c}_before")).alias(f"{c}_to_here") for c in columns])
