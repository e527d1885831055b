"""Near-duplicate texts by SimHash fingerprints and an index over their byte positions.

A fingerprint has eight bytes. Two that differ in at most two bits differ in
at most two bytes, so they share at least six bytes at the same positions.
The index files each fingerprint under the bytes at four positions at a time:
the positions are taken as four pairs, of which two fitting fingerprints
always share two. Inside a list, the bytes that a pair shares are tallied, and
pairs that reach the guaranteed number are verified bit by bit. A long list is
filed again under two of its other positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.common import written
from duebook.llm.components import connected_components

SEED = 42
#: Longest list whose members are compared pair by pair.
LONGEST_LIST = 512
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
_SPACES = str.maketrans(dict.fromkeys("\t\n\v\f\r", " "))


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a whole text: a bit is 1 if more than half of the shingles' 64-bit hashes have it.

    Words are split at ASCII white space after lower-casing A-Z. A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = [w for w in (text or "").translate(_LOWER).translate(_SPACES).encode("utf-8", "replace").split(b" ") if w]
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    ones, total = np.zeros(64, dtype=np.int64), 0
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype=">u8")
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        total += len(part)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with ``fingerprint`` as a signed 64-bit number; null texts count as empty."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", simhash("text"))


def shared_bytes(differing: np.ndarray) -> np.ndarray:
    """At how many of the eight positions two fingerprints have the same byte, given the bits in which they differ."""
    for shift in (4, 2, 1):
        differing = differing | differing >> np.uint64(shift)
    return 8 - np.bitwise_count(differing & np.uint64(0x0101010101010101))


def list_links(prints: np.ndarray, nodes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Edges that join the members of one index list which differ in at most ``max_bits`` bits.

    There are fewer edges than members: each component is tied to its least
    node. Up to ``LONGEST_LIST`` members are compared by tallying the bytes each
    pair shares. Members of a longer list share enough bytes already; they are
    compared by flipping bits and looking the result up, so the work never
    grows with their pairs.
    """
    n = len(prints)
    if n <= LONGEST_LIST:
        differing = prints[:, None] ^ prints[None, :]
        left, right = np.nonzero(shared_bytes(differing) >= 8 - max_bits)
        close = np.bitwise_count(differing[left, right]) <= max_bits
        left, right = left[close], right[close]
    else:
        order = np.argsort(prints, kind="stable")
        prints, nodes = prints[order], nodes[order]
        varying = int(np.bitwise_or.reduce(prints ^ prints[0]))
        bits = [1 << i for i in range(64) if varying >> i & 1]
        found = []
        for size in range(1, max_bits + 1):
            for flips in combinations(bits, size):
                other = prints ^ np.uint64(sum(flips))
                at = np.minimum(np.searchsorted(prints, other), n - 1)
                hit = np.nonzero(prints[at] == other)[0]
                found.append(np.stack([hit, at[hit]]))
        left, right = np.concatenate(found, axis=1)
    least = nodes.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, left, least[right])
        if (before == least).all():
            break
    return [(int(a), int(b)) for a, b in zip(nodes, least, strict=True) if a != b]


def _mask(open_positions: tuple[int, ...]) -> int:
    """All bits but those of the given byte positions, as a signed 64-bit number."""
    mask = ~sum(0xFF << (8 * position) for position in open_positions) & ((1 << 64) - 1)
    return mask - (1 << 64) if mask >> 63 else mask


def _index_lists(prints: DataFrame, max_bits: int) -> DataFrame:
    """Lists in which every two fingerprints within ``max_bits`` bits meet at least once.

    Lists are counted before any is gathered. Those with more than
    ``LONGEST_LIST`` members are filed again with only ``max_bits`` open
    positions, which leaves them at most 65,536 different fingerprints.
    """
    wide = [tuple(p for pair in pairs for p in (2 * pair, 2 * pair + 1)) for pairs in combinations(range(4), max_bits)]
    fixed = F.array(*[F.lit(_mask(positions)) for positions in wide])
    finer = F.array(*[F.array(*[F.lit(_mask(kept)) for kept in combinations(positions, max_bits)]) for positions in wide])
    entry, shared = F.struct("fingerprint", "node"), F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bytes")

    entries = prints.select("fingerprint", "node", F.posexplode(fixed).alias("choice", "mask"))
    entries = entries.select("fingerprint", "node", "choice", shared)
    sizes = entries.groupBy("choice", "bytes").count().where(F.col("count") > 1)
    sizes = written(sizes.select("choice", "bytes", (F.col("count") > LONGEST_LIST).alias("long")), "fingerprints")

    short = entries.join(sizes.where("not long"), ["choice", "bytes"], "left_semi")
    short = short.groupBy("choice", "bytes").agg(F.collect_list(entry).alias("members"))
    long = entries.join(sizes.where("long"), ["choice", "bytes"], "left_semi")
    long = long.select("fingerprint", "node", "choice", F.explode(F.element_at(finer, F.col("choice") + 1)).alias("mask"))
    long = long.groupBy("choice", "mask", shared).agg(F.collect_list(entry).alias("members"))
    return short.select("members").unionByName(long.where(F.size("members") > 1).select("members"))


def link_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(fingerprint, component) of (doc_id, fingerprint) rows: the least doc_id reachable over links.

    Equal fingerprints are folded into one entry with their least doc_id
    first, so a group of copies costs one entry however large it is. Rows
    without an id add no entry. Rows that repeat a doc_id are one document.
    ``max_bits`` can be 1 or 2: the lists then stay bounded by 65,536 members.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    distinct = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    distinct = written(distinct, "fingerprints")

    def edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for members in batch["members"]:
                pairs = np.array([(m["fingerprint"], m["node"]) for m in members], dtype=np.int64)
                found += list_links(pairs[:, 0].astype(np.uint64), pairs[:, 1], max_bits)
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    links = _index_lists(distinct, max_bits).mapInPandas(edges, "a long, b long")
    components = connected_components(links, "fingerprints")
    return distinct.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per row of ``docs``.

    ``component_id`` is the least doc_id that can be reached over pairs of
    fingerprints within ``max_bits`` bits. A row without an id gets the
    component of its fingerprint, or null where no other row has it.
    """
    return _grouped(docs.select("doc_id", "text"), shingle_words, max_bits)


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``docs`` without its text, with ``fingerprint`` and ``component_id``."""
    prints = written(with_fingerprint(docs, shingle_words).drop("text"), "fingerprints")
    groups = written(link_fingerprints(prints, max_bits), "fingerprints")
    found = prints.join(groups, "fingerprint", "left")
    return found.select(*prints.columns, F.col("component").alias("component_id"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the least doc_id.

    Rows without an id stay only where their group has no other. Repeated rows
    are one document. The choice is made on keys alone; texts are shuffled
    once, to meet it.
    """
    keys = {"id_key": F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text_key": F.xxhash64("text")}
    named = [column.alias(name) for name, column in keys.items()]
    groups = _grouped(docs.select("doc_id", "text", *named), shingle_words, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "id_key")).alias("first")
    alone = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    kept = groups.groupBy("component_id", alone).agg(first).select("first.id_key", "first.text_key")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), *named).join(written(kept, "fingerprints"), list(keys), "left_semi")
    return rows.dropDuplicates(list(keys)).select("doc.*")
