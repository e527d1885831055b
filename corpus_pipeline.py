"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes (spark, docs, folder) and
returns documents again, the last one packed token pieces. ``run`` writes
every stage's result to shared storage before the next one reads it, so a
lost executor never sets the corpus back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm import fingerprints, packing, quality, secret_ledger, toxicity
from duebook.llm.common import read_table, written
from duebook.llm.queries import tokenizer_content


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier scores below 0.3."""
    model = quality.fit_quality_model(docs, read_table(spark, folder, "labels"))
    return quality.keep_good(docs, model, least=0.3)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the toxicity model scores 0.5 or more."""
    model = toxicity.fit_toxicity_model(docs, read_table(spark, folder, "labels"))
    return toxicity.drop_toxic(docs, model, least=0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints link within two bits."""
    return fingerprints.keep_one_of_each(docs, shingle_words=3, max_bits=2)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces passwords, tokens and keys in the texts, and counts the characters again."""
    hidden = secret_ledger.redact(docs, secret_ledger.update_ledger(docs))
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))
    return hidden


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenizes the documents and places every piece in a training sequence of at most 1024 tokens."""
    pieces = packing.cut_documents(docs, tokenizer_content("byte_bpe_50k.tiktoken"), window=1024)
    return packing.pack_pieces(written(pieces, "packing"), window=1024).drop("task", "nth")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), "corpus-" + name.lower().replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
