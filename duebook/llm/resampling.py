"""Choosing the documents of a corpus that are most like a target, with chance in proportion to likeness.

Words are counted by bucket, over the whole corpus and over the target
texts. A bucket's gain is the logarithm of how much more common it is in the
target, and a document's weight is the sum of its words' gains, looked up in
one array. Random noise drawn from each document's id turns the highest
weights into a sample without replacement.

The ranking is a radix sort spread over the cluster: one stable counting sort
per digit of the key (score, then id), least digit first. Each pass counts
the rows of every block and digit, adds up the counts to find where each of
them starts, and so gives every row its new place. No pass needs one task to
see more than a block.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.llm.common import written

BLOCK_BITS = 20
"""One task puts at most 2**20 neighbouring rows in order."""
DIGIT_BITS = 16
TEXT_AT_ONCE = 1 << 20

#: Everything in ASCII but digits and small letters separates words.
_SEPARATORS = bytes(32 if b < 128 and not (48 <= b < 58 or 97 <= b < 123) else b for b in range(256))


def _word_lists(text: str | None) -> Iterator[list[bytes]]:
    """The words of a whole text, a part of it at a time."""
    data = (text or "").encode().lower().translate(_SEPARATORS)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + TEXT_AT_ONCE)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def _features(text: str | None, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """(words, buckets of all runs of 1 to ``longest`` words that end there) for each part of a whole text."""
    before: list[bytes] = []
    for part in _word_lists(text):
        found = [np.fromiter(map(zlib.crc32, part), np.uint32, len(part))]
        for size in range(2, longest + 1):
            near = before[-(size - 1) :] + part
            runs = map(b" ".join, zip(*[near[k:] for k in range(size)], strict=False))
            found.append(np.fromiter(map(zlib.crc32, runs), np.uint32))
        yield len(part), np.concatenate(found) % buckets
        before = near[-(longest - 1) :] if longest > 1 else before


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How often each bucket occurs in a column ``text``: whole texts, all rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                for _, found in _features(text, longest, buckets):
                    np.add.at(totals, found, 1)
        met = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": met, "n": totals[met]})

    totals = np.zeros(buckets, dtype=np.int64)
    for bucket, n in texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """floor(1000 ln(share in the target / share in the corpus)) of each bucket, every count raised by one."""
    s, t, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    rows = zip(corpus.tolist(), target.tolist(), strict=True)
    ratios = [(there + 1) * (s + buckets) / ((here + 1) * (t + buckets)) for here, there in rows]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def _noise(doc_id: int, seed: int) -> int:
    """Gumbel noise in thousandths, always the same for an id."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 1, seed: int = 2024) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every row; a row without an id has no score."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                parts = [(words, len(found), int(gains[found].sum())) for words, found in _features(text, longest, len(gains))]
                words, features, weight = map(sum, zip(*parts, strict=True)) if parts else (0, 0, 0)
                rows.append((doc_id, words, features, weight, weight + _noise(int(doc_id), seed) if doc_id else None))
            table = pd.DataFrame(rows, columns=["doc_id", "n_words", "n_features", "weight", "score"])
            yield table.astype({"doc_id": "object", "score": "Int64"})

    # Ids travel as text: pandas would turn a column of numbers with a null into floats.
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    scored = texts.mapInPandas(score, "doc_id string, n_words long, n_features long, weight long, score long")
    return scored.withColumn("doc_id", F.col("doc_id").cast("long"))


def _digits(key: Column, low: int, high: int) -> list[Column]:
    """The digits, least first, of whole numbers from ``low`` to ``high``, counted from the lowest."""
    span = high - low
    # A span over 63 bits would overflow; with the sign bit turned, numbers compare like unsigned ones.
    above = key - F.lit(low) if span < 1 << 63 else key.bitwiseXOR(F.lit(-(1 << 63)))
    bits = span.bit_length() if span < 1 << 63 else 64
    passes = -(-bits // DIGIT_BITS)
    width = -(-bits // passes) if passes else 0
    return [F.shiftrightunsigned(above, k * width).bitwiseAND(F.lit((1 << width) - 1)) for k in range(passes)]


def _counting_sort(rows: DataFrame, digit: Column) -> DataFrame:
    """``rows`` with ``place`` moved by a stable sort on one digit; the new places are 0, 1, 2, ... without gaps.

    A row's new place is the number of rows with a smaller digit, plus those
    of the same digit in earlier blocks, plus those before it in its own.
    """
    rows = rows.withColumn("digit", digit).withColumn("block", F.shiftright("place", BLOCK_BITS))
    counts = rows.groupBy("digit", "block").agg(F.count("*").alias("n"))
    # At most 2**16 digits, whatever the number of rows.
    smaller = counts.groupBy("digit").agg(F.sum("n").alias("n"))
    smaller = smaller.select("digit", (F.sum("n").over(Window.orderBy("digit")) - F.col("n")).alias("smaller"))
    earlier = F.sum("n").over(Window.partitionBy("digit").orderBy("block")) - F.col("n")
    starts = counts.select("digit", "block", earlier.alias("earlier")).join(smaller, "digit")
    starts = starts.select("digit", "block", (F.col("smaller") + F.col("earlier")).alias("start"))
    nth = F.row_number().over(Window.partitionBy("block", "digit").orderBy("place")) - 1
    moved = rows.withColumn("nth", nth).join(starts, ["block", "digit"])
    return moved.withColumn("place", F.col("start") + F.col("nth")).drop("digit", "block", "start", "nth")


def radix_sorted(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``place``, their position from 0 when sorted by whole-number columns, the first one counting most.

    Rows equal in all keys lie next to each other. Keys must not be null. An
    existing column ``place`` is replaced. Each pass is written to shared
    storage, so a lost executor repeats only its own tasks.
    """
    # Any order will do at first; these numbers have gaps between partitions.
    current = written(rows.withColumn("place", F.monotonically_increasing_id()), "radix-sort")
    bounds = current.agg(*[f(k) for k in keys for f in (F.min, F.max)]).first()
    if bounds[0] is None:
        return current
    digits = [d for i in reversed(range(len(keys))) for d in _digits(F.col(keys[i]), bounds[2 * i], bounds[2 * i + 1])]
    for digit in digits or [F.lit(0)]:
        current = written(_counting_sort(current, digit), "radix-sort")
    return current


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; ``rank`` is null for those not drawn.

    Of the documents with ``least_words`` words or more, ``percent`` in a
    hundred are drawn, rounded down: those with the highest scores, ties to
    the smaller id. A null text has no words. A row without an id is scored
    by nothing and never drawn. Repeated rows are drawn one by one. ``docs``
    needs doc_id and text, ``target`` text; other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = written(weigh(docs, gains, longest, seed), "weights")
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    ranked = radix_sorted(scored.where(able).withColumn("lacking", -F.col("score")), ["lacking", "doc_id"])
    drawn = ranked.count() * percent // 100
    rank = F.when(F.col("place") < drawn, F.col("place") + 1).cast("long")
    columns = ["doc_id", "n_features", "weight", "score"]
    others = scored.where(~able).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*columns, rank.alias("rank")).unionByName(others)
