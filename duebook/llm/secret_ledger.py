"""Secret scanning with a ledger of contents already scanned.

Every version of every document is a blob named by the SHA-256 of its text.
The ledger holds one entry per blob and rule version. A run scans only the
pairs that the ledger lacks and joins findings back to all documents that
have, or had, that content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.common import written

RULE_VERSION = 1
SPANS = "array<struct<kind:string, start:long, end:long>>"
LEDGER = f"blob string, rule_version int, spans {SPANS}"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, the group that must reach a length, and that length."""

    kind: str
    pattern: re.Pattern
    group: int
    least: int


RULES = (
    Rule(
        "assign",
        re.compile(r"((?ai:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"),
        2,
        8,
    ),
    Rule("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    Rule("hex", re.compile(r"[0-9a-f]+"), 0, 32),
)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret in a whole text, in code points, by start and then rule order.

    Matches of one rule do not overlap; those too short for the rule are dropped.
    """
    found = []
    for order, rule in enumerate(RULES):
        for m in rule.pattern.finditer(text or ""):
            if m.end(rule.group) - m.start(rule.group) >= rule.least:
                found.append((m.start(), order, rule.kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def with_blob(docs: DataFrame) -> DataFrame:
    """``docs`` with ``blob``, the content address of each text; a null text is the empty one."""
    return docs.withColumn("blob", F.sha2(F.coalesce("text", F.lit("")), 256))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """New ledger entries for the blobs of ``versions`` that ``ledger`` lacks under the current rules.

    Copies are dropped where they are read, before the shuffle, so a text
    that fills a third of the table is sent once per task and scanned once.
    """
    blobs = with_blob(versions.select("text")).dropDuplicates(["blob"])
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rule_version") == RULE_VERSION), "blob", "left_anti")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t)] for t in batch["text"]]
            yield pd.DataFrame({"blob": batch["blob"], "rule_version": RULE_VERSION, "spans": spans})

    return blobs.select("blob", "text").mapInPandas(scan, LEDGER)


def update_ledger(versions: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """The ledger with the entries that ``versions`` adds; those are written to shared storage."""
    new = written(scan_unseen(versions, ledger), "secret-ledger")
    return new if ledger is None else ledger.unionByName(new)


def secrets_by_document(docs: DataFrame, ledger: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``, the spans that the ledger has for each row's text under the current rules.

    Columns of ``docs`` named ``secrets`` or ``blob`` are replaced or dropped.
    """
    current = ledger.where(F.col("rule_version") == RULE_VERSION).select("blob", F.col("spans").alias("secrets"))
    return with_blob(docs.drop("secrets", "blob")).join(current, "blob", "left").drop("blob")


def redact(docs: DataFrame, ledger: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret span of the text replaced by ``mask``; overlapping spans become one."""

    @F.pandas_udf("string")
    def cover(texts: pd.Series, secrets: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, secrets, strict=True):
            parts, at = [], 0
            for span in spans:
                if span["start"] >= at:
                    parts += [text[at : span["start"]], mask]
                at = max(at, span["end"])
            out.append("".join([*parts, text[at:]]))
        return pd.Series(out, dtype=object)

    # The rows travel in one column, so none of their names can clash with those of the ledger.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    found = secrets_by_document(rows, ledger)
    hidden = F.when(F.size("secrets") > 0, cover(F.coalesce("text", F.lit("")), F.coalesce("secrets", F.array().cast(SPANS))))
    return found.select(F.col("doc").withField("text", F.coalesce(hidden, "text")).alias("doc")).select("doc.*")
