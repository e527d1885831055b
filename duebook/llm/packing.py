"""Packing documents into training sequences by minimum bin slack.

Documents are tokenized, closed with an end id and cut into windows. What is
left of each document is packed by length alone: while lengths remain, a
subset-sum over the remaining multiset, kept as a bit set of reachable sums,
finds the fill of the next sequence that comes closest to its capacity, and
backtracking tells how many pieces of each length it takes. The same fill is
used as often as the lengths allow, so the plan depends on the number of
different lengths and not on the number of documents.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Mapping
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary, task int, nth long"
#: How the vocabulary's texts are split before merging: contractions, words, numbers, marks and white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: The splitting pattern gives up on very long runs of white space, so these are split off first.
LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class ByteTokenizer:
    """A byte-level BPE tokenizer from a rank file's content, which has a token in base 64 and its id on each line.

    ``special`` gives the ids of names such as an end mark that a text may
    hold; without it they are ordinary text.
    """

    def __init__(self, ranks: bytes, special: Mapping[str, int] | None = None):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self._tokens = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=WORDS, mergeable_ranks=self._tokens, special_tokens=dict(special or {}))

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        """Merges a whole text as if it were one word."""
        return tiktoken.Encoding("unsplit", pat_str=r"(?s:.+)", mergeable_ranks=self._tokens, special_tokens={})

    def _plain(self, text: str) -> list[int]:
        return self._encoding.encode(text, allowed_special="all", disallowed_special=())

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text of any length."""
        text, ids, done = text or "", [], 0
        for gap in LONG_GAP.finditer(text):
            # The last space of a gap belongs to what follows it.
            end = gap.end() if gap.end() == len(text) else gap.end() - 1
            ids += self._plain(text[done : gap.start()])
            ids += self._unsplit.encode_ordinary(text[gap.start() : end])
            done = end
        return ids + self._plain(text[done:]) if done else self._plain(text)


@lru_cache(maxsize=2)
def load_tokenizer(ranks: bytes, special: tuple[tuple[str, int], ...] = ()) -> ByteTokenizer:
    """The tokenizer, kept for later tasks of the same worker."""
    return ByteTokenizer(ranks, dict(special))


def cut_documents(
    docs: DataFrame, ranks: bytes, window: int = 1024, end_id: int = 0, special: Mapping[str, int] | None = None
) -> DataFrame:
    """Pieces of at most ``window`` tokens, in which each id of each document lies exactly once.

    ``ids`` holds a piece's ids as little-endian unsigned 32-bit numbers and
    ``start`` counts its document's ids before it. ``task`` and ``nth`` number
    the pieces of one length within the task that cut them. A null or empty
    text is the end id alone. Names in ``special`` get their ids where a text
    holds them.
    """
    names = tuple((special or {}).items())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, task, met = load_tokenizer(ranks, names), TaskContext.get().partitionId(), {}
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                for doc_id, text in zip(batch["doc_id"][at : at + 500], batch["text"][at : at + 500], strict=True):
                    ids = np.array(tokenizer.encode(text), dtype="<u4").tobytes() + end
                    total = len(ids) // 4
                    for start in range(0, total, window):
                        length = min(window, total - start)
                        nth = met[length] = met.get(length, -1) + 1
                        own = ids[4 * start : 4 * (start + length)]
                        rows.append((doc_id, start, length, total, own, task, nth))
                frame = pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids", "task", "nth"])
                yield frame.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECES)


def closest_fill(lengths: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` best, the greatest length among them.

    Bit s of the set says that the sum s can be reached. Each length's copies
    enter in doubling groups; the sets before each length are kept, and
    walking back through them recovers the counts.
    """
    longest = max(lengths)
    room = capacity - longest
    others = [(n, min(c - (n == longest), room // n)) for n, c in sorted(lengths.items(), reverse=True) if n <= room]
    reachable, before, full = 1, [], (1 << (room + 1)) - 1
    for n, count in others:
        before.append((n, reachable))
        group = 1
        while count > 0:
            taken = min(group, count)
            reachable |= reachable << taken * n & full
            count, group = count - taken, 2 * group
        if reachable >> room & 1:
            break
    left, fill = reachable.bit_length() - 1, {longest: 1}
    for n, reached in reversed(before):
        while not reached >> left & 1:
            left -= n
            fill[n] = fill.get(n, 0) + 1
    return fill


def plan_fills(lengths: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(repetitions, fill) until every piece is placed; each step uses up at least one length's present fill."""
    remaining, plan = {n: c for n, c in lengths.items() if c}, []
    while remaining:
        fill = closest_fill(remaining, capacity)
        times = min(remaining[n] // k for n, k in fill.items())
        plan.append((times, fill))
        for n, k in fill.items():
            remaining[n] -= times * k
            if not remaining[n]:
                del remaining[n]
    return plan


def pack_pieces(pieces: DataFrame, window: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its sequence and the tokens before it there.

    Needs ``length``, ``task`` and ``nth`` as ``cut_documents`` gives them, from
    a table that is not computed again. Only the number of pieces per length,
    at most ``window`` rows, reaches the driver. Pieces get consecutive numbers
    within their length from per-task counts; no length is sorted or collected,
    however many pieces have it. Sequences are numbered from 0 without gaps.
    """
    spark = pieces.sparkSession
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    numbered = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("slot_earlier"))
    lengths = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    slots, sequence, used = [], 0, dict.fromkeys(lengths, 0)
    for times, fill in plan_fills(lengths, window):
        offset = 0
        for n, k in sorted(fill.items(), reverse=True):
            slots.append((n, used[n], used[n] + times * k, k, sequence, offset))
            used[n] += times * k
            offset += n * k
        sequence += times
    columns = "length long, slot_first long, slot_past long, slot_each long, slot_sequence long, slot_offset long"
    # At most one slot per length and fill: its size follows the window, never the data.
    slot = F.broadcast(spark.createDataFrame(slots, columns))
    placed = pieces.join(numbered, ["length", "task"]).join(slot, "length")
    placed = placed.where("nth + slot_earlier >= slot_first and nth + slot_earlier < slot_past")
    return placed.select(
        *pieces.columns,
        F.expr("slot_sequence + (nth + slot_earlier - slot_first) div slot_each").alias("sequence_id"),
        F.expr("slot_offset + length * ((nth + slot_earlier - slot_first) % slot_each)").alias("offset"),
    )
