"""Ready-made queries of (spark, folder) over the folder's tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm import (
    fingerprints,
    language_id,
    line_runs,
    metric_search,
    packing,
    page_text,
    phrases,
    pieces,
    quality,
    resampling,
    secret_ledger,
    toxicity,
    vector_links,
)
from duebook.llm.common import held_out, read_table, written


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_content(name: str) -> bytes:
    """The file's content, which travels to the executors with the tasks that need it."""
    with open(tokenizer_file(name), "rb") as file:
        return file.read()


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, and whether it lies too far from all known languages."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_language_model(docs)
    found = language_id.identify_language(docs, model)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "language.*")


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity_model(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity.toxicity_of(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality score and decision for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_quality_model(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality.quality_of(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def packed_documents(spark: SparkSession, folder: str, window: int = 1024) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    docs = read_table(spark, folder, "documents")
    special = {"<|endoftext|>": 50256}
    cut = packing.cut_documents(docs, tokenizer_content("byte_bpe_50k.tiktoken"), window, special=special)
    cut = written(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "packing")
    packed = packing.pack_pieces(cut, window)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and a digest of the secrets in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ledger = secret_ledger.update_ledger(docs)
    found = secret_ledger.secrets_by_document(docs, ledger)
    counts = [
        F.expr(f"cast(size(filter(secrets, s -> s.kind = '{rule.kind}')) as long) as n_{rule.kind}") for rule in secret_ledger.RULES
    ]
    listed = F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    joined = F.array_join(listed, ",")
    return found.select("doc_id", *counts, F.sha2(joined, 256).alias("base_sha256"), joined.alias("spans"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's subword ids, and a digest of the text they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = tokenizer_content("piece_bpe_32k.model")
    tokens = pieces.round_trips(docs, model).select("doc_id", "pieces.*")
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = fingerprints.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding among those with its label."""
    return vector_links.link_vectors(read_table(spark, folder, "embeddings"), least_cosine=0.93)


def best_vector_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches, over all embeddings, of each embedding whose id is divisible by 100."""
    vectors = written(metric_search.whole_numbers(read_table(spark, folder, "embeddings")), "metric-search")
    return metric_search.top_matches(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its number of characters."""
    found = page_text.extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best, by counts over all documents."""
    return phrases.collocations(read_table(spark, folder, "documents"), least=30, top=2000)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and its rank if it is among the tenth drawn by it."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), percent=10)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many of them other documents repeat, and a digest of the text that stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = line_runs.drop_repeated_lines(docs, least_length=40, least_documents=5)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
