"""Phrases whose words occur together far more often than apart, mined over a whole corpus.

Almost all of a corpus's word sequences are rare, so counting each of them
exactly would need memory for all. Instead, every sequence is hashed and
dealt to a hash partition, which keeps a Misra-Gries summary: a bounded
number of counters that is larger than the partition's occurrences divided
by the threshold. Every sequence that reaches the threshold is then certain
to survive. A second pass over the texts counts the survivors exactly.

Words are summarised first, then pairs of surviving words, then longer
sequences of surviving pairs, because no phrase is more frequent than a part
of it. Survivors travel as a bit map of fixed size. Two sequences may share a
bit; that costs a needless exact count and never a wrong result.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.llm.common import written

LONGEST = 4
"""Words in the longest phrase."""
FILTER_BITS = 27
"""The bit map of survivors has 2**27 bits (16 MB), however large the corpus is."""
TEXT_AT_ONCE = 1 << 20
"""Bytes of text that a worker hashes in one go; longer texts are read in overlapping parts."""
HASHES_AT_ONCE = 1 << 22
"""Hashes that a worker collects before it sums them up and hands them on."""
PARTITION_MASS = 1 << 22
"""Occurrences that a hash partition should get; their number divided by the threshold bounds its counters."""
PHRASES_AT_ONCE = 400_000
"""Different phrases that a worker counts before it hands them on."""

_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Characters that end a piece become line breaks and tabs become spaces.
_SEPARATORS = bytes.maketrans(_ENDS + b"\t", b"\n" * len(_ENDS) + b" ")
_GAP = re.compile(rb"[ \n]")
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others; different values stay different."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=8)
def _powers(base: int, rounded: int) -> np.ndarray:
    """The first ``rounded`` powers of ``base``, modulo 2**64."""
    steps = np.full(rounded, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


@lru_cache(maxsize=10_000)
def _seed(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _parts(text: str) -> Iterator[tuple[bytes, int]]:
    """(part, fresh): the text cut between words; phrases whose last word starts before ``fresh`` were in an earlier part."""
    data = text.encode().lower().translate(_SEPARATORS)
    start = fresh = 0
    while fresh < len(data):
        gap = _GAP.search(data, fresh + TEXT_AT_ONCE)
        end = gap.start() if gap else len(data)
        part = data[start:end]
        yield part, fresh - start
        tail = part.rsplit(None, LONGEST - 1)
        if len(tail) == LONGEST:
            start += len(tail[0])
        fresh = end


class _Buffer:
    """Texts of several documents side by side, with the hashes of their word sequences."""

    def __init__(self, texts: list[tuple[str, bytes, int]]):
        self.langs = [lang for lang, _, _ in texts]
        self.data = b"\n".join([part for _, part, _ in texts])
        data = np.frombuffer(self.data, dtype=np.uint8)
        inside = (data != 32) & (data != 10)
        edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0), append=np.int8(0)))
        self.starts, self.ends = edges[::2], edges[1::2]
        sizes = np.array([len(part) + 1 for _, part, _ in texts])
        begins = np.cumsum(sizes) - sizes
        self.text = np.searchsorted(begins, self.starts, "right") - 1
        self._fresh = self.starts >= (begins + np.array([fresh for _, _, fresh in texts]))[self.text]
        self._piece = np.searchsorted(np.flatnonzero(data == 10), self.starts)
        self._letters = data[inside]

    def words(self, base: int) -> np.ndarray:
        """A hash of each word and its language that does not depend on where the word stands."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        sizes = self.ends - self.starts
        first = np.cumsum(sizes) - sizes
        within = np.arange(len(self._letters)) - np.repeat(first, sizes)
        powers = _powers(base, 1 << max(6, int(sizes.max()).bit_length()))
        hashes = np.add.reduceat((self._letters.astype(np.uint64) + np.uint64(1)) * powers[within], first)
        seeds = np.array([_seed(lang) for lang in self.langs], dtype=np.uint64)
        return _mixed(_mixed(hashes) ^ seeds[self.text])

    def fresh_words(self) -> np.ndarray:
        """The number of each text's words that no earlier part had."""
        return np.bincount(self.text[self._fresh], minlength=len(self.langs))

    def phrases(self, survivors: np.ndarray | None, most: int, sizes: Sequence[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(size, first words, hashes) of the phrases of each of ``sizes`` that may be frequent by ``survivors``."""
        words = self.words(_BASES[0])
        at, hashes = np.arange(len(words)), words
        known = _survives(survivors, words) if most > 1 else None
        pairs = np.zeros(len(words), dtype=bool)
        for size in range(1, most + 1):
            if size > 1:
                going = at + size - 1 < len(words)
                at, hashes = at[going], hashes[going]
                going = self._piece[at] == self._piece[at + size - 1]
                if size == 2:
                    going &= known[at] & known[at + 1]
                else:
                    going &= pairs[at + size - 2]
                at, hashes = at[going], hashes[going]
                hashes = _mixed(hashes * np.uint64(_BASES[1]) + words[at + size - 1])
            if size in sizes:
                new = self._fresh[at + size - 1]
                yield size, at[new], hashes[new]
            if size == 2 < most:
                good = _survives(survivors, hashes)
                at, hashes = at[good], hashes[good]
                pairs[at] = True


def _packed(keys: np.ndarray) -> bytes:
    """Ascending 32-bit keys as the steps between them, high bytes together, which compress well."""
    return np.diff(keys, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel(), dtype=np.uint32)


def _survives(survivors: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - FILTER_BITS)
    return (survivors[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _buffers(batches: Iterator[pd.DataFrame]) -> Iterator[_Buffer]:
    waiting, size = [], 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            for part, fresh in _parts(text):
                waiting.append((lang, part, fresh))
                size += len(part) + 1
                if size >= TEXT_AT_ONCE:
                    yield _Buffer(waiting)
                    waiting, size = [], 0
    if waiting:
        yield _Buffer(waiting)


class Summary:
    """A mergeable Misra-Gries summary of whole-number keys: no count is too low by more than ``error``.

    ``error`` never exceeds the number of occurrences divided by ``capacity`` + 1.
    """

    def __init__(self, capacity: int):
        self.capacity, self.error = capacity, 0
        self.keys, self.counts = np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)
        self._new: list[tuple[np.ndarray, np.ndarray]] = []
        self._size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merges another summary, or exact counts."""
        self._new.append((keys, counts))
        self._size += len(keys)
        if self._size > self.capacity:
            self.settle()

    def settle(self) -> None:
        """Sums equal keys; if too many are left, takes the same number off every count until the rest fits."""
        keys = np.concatenate([self.keys, *[k for k, _ in self._new]])
        counts = np.concatenate([self.counts, *[c for _, c in self._new]])
        self._new, self._size = [], 0
        if len(keys):
            order = np.argsort(keys, kind="stable")
            keys, counts = keys[order], counts[order]
            first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            keys, counts = keys[first], np.add.reduceat(counts, first)
        if len(keys) > self.capacity:
            less = int(np.partition(counts, len(counts) - self.capacity - 1)[len(counts) - self.capacity - 1])
            self.error += less
            keys, counts = keys[counts > less], counts[counts > less] - less
        self.keys, self.counts = keys, counts


def _surviving(texts: DataFrame, least: int, sizes: Sequence[int], earlier: np.ndarray | None, partitions: int) -> np.ndarray:
    """The bit map ``earlier`` with the hashes of all phrases of ``sizes`` that occur ``least`` times or more.

    A task sums up what it reads and sends one row per hash partition, with
    32 bits of each hash. A partition is a range of hashes, so it owns a
    stretch of the bit map, and all stretches together never exceed the map's
    fixed size.
    """
    width = (1 << FILTER_BITS) // partitions
    own_bits = partitions.bit_length() - 1

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, size = [], 0

        def summed() -> pd.DataFrame:
            keys, counts = np.unique(np.concatenate(found) >> np.uint64(32 - own_bits), return_counts=True)
            bounds = np.searchsorted(keys, np.arange(partitions, dtype=np.uint64) << np.uint64(32))
            keys = keys.astype(np.uint32)
            rows = [
                (p, _packed(keys[a:b]), counts[a:b].astype(np.int32).tobytes(), int(counts[a:b].sum()))
                for p, (a, b) in enumerate(zip(bounds, [*bounds[1:], len(keys)], strict=True))
                if a < b
            ]
            return pd.DataFrame(rows, columns=["part", "keys", "counts", "mass"])

        for buffer in _buffers(batches):
            for _, _, hashes in buffer.phrases(earlier, max(sizes), sizes):
                found.append(hashes)
                size += len(hashes)
            if size >= HASHES_AT_ONCE:
                yield summed()
                found, size = [], 0
        if size:
            yield summed()

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, summary = None, None

        def stretch() -> pd.DataFrame:
            summary.settle()
            frequent = summary.keys[summary.counts + summary.error >= least]
            bits = np.zeros(width, dtype=np.uint8)
            bits[frequent >> np.uint32(32 + own_bits - FILTER_BITS)] = 1
            return pd.DataFrame({"part": [part], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.part != part:
                    if part is not None:
                        yield stretch()
                    part, summary = row.part, Summary(row.total // least + 1)
                summary.add(_unpacked(row.keys), np.frombuffer(row.counts, np.int32).astype(np.int64))
        if part is not None:
            yield stretch()

    dealt = texts.mapInPandas(deal, "part int, keys binary, counts binary, mass long")
    whole = dealt.withColumn("total", F.sum("mass").over(Window.partitionBy("part"))).drop("mass")
    bits = np.zeros((1 << FILTER_BITS) // 8, dtype=np.uint8) if earlier is None else earlier.copy()
    for row in whole.mapInPandas(merge, "part int, bits binary").collect():
        stretch = np.frombuffer(row["bits"], dtype=np.uint8)
        bits[row["part"] * len(stretch) : (row["part"] + 1) * len(stretch)] |= stretch
    return bits


class _Tally:
    """Exact counts of the phrases that a task has met; each phrase is spelled out once."""

    def __init__(self):
        self.hashes, self.checks = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint64)
        self.counts, self.number = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.spelled: list[tuple[str, str]] = []

    def add(self, buffer: _Buffer, survivors: np.ndarray, longest: int) -> None:
        """Counts the surviving phrases of a buffer. Phrases are the same only if two independent hashes agree."""
        checks, found = buffer.words(_BASES[1]), []
        for size, at, hashes in buffer.phrases(survivors, longest, range(1, longest + 1)):
            good = _survives(survivors, hashes)
            at, hashes = at[good], hashes[good]
            check = checks[at]
            for k in range(1, size):
                check = _mixed(check * np.uint64(_BASES[0]) + checks[at + k])
            found.append((hashes, check, at, at + size - 1))
        hashes, check, first, last = map(np.concatenate, zip(*found, strict=True))
        if not len(hashes):
            return
        order = np.argsort(hashes)
        hashes, check = hashes[order], check[order]
        new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (check[1:] != check[:-1])))
        start = np.flatnonzero(new)
        times, hashes, check = np.diff(start, append=len(order)), hashes[start], check[start]
        first, last = first[order[start]], last[order[start]]

        known = np.searchsorted(self.hashes, hashes)
        met = known < len(self.hashes)
        met[met] = (self.hashes[known[met]] == hashes[met]) & (self.checks[known[met]] == check[met])
        np.add.at(self.counts, known[met], times[met])
        new = ~met
        number = np.arange(len(self.spelled), len(self.spelled) + int(new.sum()))
        places = zip(buffer.starts[first[new]].tolist(), buffer.ends[last[new]].tolist(), buffer.text[first[new]].tolist(), strict=True)
        self.spelled += [(buffer.langs[text], b" ".join(buffer.data[a:b].split()).decode()) for a, b, text in places]
        merged = [np.concatenate(pair) for pair in (
            (self.hashes, hashes[new]), (self.checks, check[new]), (self.counts, times[new]), (self.number, number))]
        order = np.argsort(merged[0], kind="stable")
        self.hashes, self.checks, self.counts, self.number = [column[order] for column in merged]

    def rows(self, partitions: int) -> pd.DataFrame:
        """The counts by hash partition and language, phrases joined by line breaks, which they cannot hold."""
        shares: dict[tuple[int, str], tuple[list[str], list[int]]] = {}
        parts = (self.hashes >> np.uint64(65 - partitions.bit_length())).tolist()
        for part, number, n in zip(parts, self.number.tolist(), self.counts.tolist(), strict=True):
            lang, phrase = self.spelled[number]
            phrases, counts = shares.setdefault((part, lang), ([], []))
            phrases.append(phrase)
            counts.append(n)
        table = [(p, lang, "\n".join(phrases), np.array(n).tobytes()) for (p, lang), (phrases, n) in shares.items()]
        return pd.DataFrame(table, columns=["part", "lang", "phrases", "counts"])


def _exact_counts(texts: DataFrame, survivors: np.ndarray, least: int, longest: int, partitions: int) -> DataFrame:
    """(lang, phrase, n) of all phrases that occur ``least`` times, and all words of a language as the phrase ''."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tally, words = _Tally(), Counter()
        for buffer in _buffers(batches):
            for lang, n in zip(buffer.langs, buffer.fresh_words().tolist(), strict=True):
                words[lang] += n
            tally.add(buffer, survivors, longest)
            if len(tally.spelled) >= PHRASES_AT_ONCE:
                yield tally.rows(partitions)
                tally = _Tally()
        yield tally.rows(partitions)
        sums = [(0, lang, "", np.array([n]).tobytes()) for lang, n in words.items()]
        yield pd.DataFrame(sums, columns=["part", "lang", "phrases", "counts"])

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, totals = None, Counter()

        def frequent() -> pd.DataFrame:
            rows = [(lang, phrase, n) for (lang, phrase), n in totals.items() if n >= least or not phrase]
            totals.clear()
            return pd.DataFrame(rows, columns=["lang", "phrase", "n"])

        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.part != part:
                    yield frequent()
                    part = row.part
                for phrase, n in zip(row.phrases.split("\n"), np.frombuffer(row.counts, np.int64).tolist(), strict=True):
                    totals[row.lang, phrase] += n
        yield frequent()

    dealt = texts.mapInPandas(deal, "part int, lang string, phrases string, counts binary")
    return dealt.repartition("part").sortWithinPartitions("part").mapInPandas(total, "lang string, phrase string, n long")


def frequent_phrases(docs: DataFrame, least: int, longest: int = LONGEST) -> DataFrame:
    """(lang, phrase, n): every phrase of 1 to ``longest`` words that occurs ``least`` times or more in a language.

    Words are split at spaces and tabs after A-Z were lower-cased, and
    phrases do not reach over ``. , ; : ! ?`` or a line break. The phrase ''
    stands for all words of a language. A missing language is ``und``, a
    missing text an empty one; repeated rows count as often as they occur.
    Needs a column ``text`` and a column ``lang``; others are ignored.
    """
    if not 2 <= longest <= LONGEST:
        raise ValueError(f"phrases have 2 to {LONGEST} words at most")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    most_words = (texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0) // 2
    partitions = 1 << min(FILTER_BITS - 3, max(8, int(most_words // PARTITION_MASS).bit_length()))
    survivors = _surviving(texts, least, [1], None, partitions)
    survivors = _surviving(texts, least, [2], survivors, partitions)
    if longest > 2:
        survivors = _surviving(texts, least, range(3, longest + 1), survivors, partitions)
    return _exact_counts(texts, survivors, least, longest, partitions)


def _within(words: str, least: int, most: str) -> str:
    """SQL for all runs of ``least`` to ``most`` consecutive words of an array."""
    runs = f"transform(sequence(1, size({words}) - m + 1), i -> array_join(slice({words}, i, m), ' '))"
    return f"flatten(transform(sequence({least}, {most}), m -> {runs}))"


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, longest: int = LONGEST) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the phrases that hold together best, ``top`` for each language.

    A phrase of 2 words or more that occurs ``a`` times is cut where its two
    parts, which occur ``l`` and ``r`` times, hold together worst: at the
    lowest floor(2000000 a / (l + r)), the earliest such cut. It is dropped if
    a longer phrase around it accounts for 80 % of its occurrences. ``n``
    counts the language's words. See ``frequent_phrases`` for words and odd rows.
    """
    frequent = written(frequent_phrases(docs, least, longest), "phrases")
    spelled = frequent.where("phrase != ''").withColumn("words", F.split("phrase", " "))
    found = spelled.where("size(words) > 1")
    cuts = found.select("lang", "phrase", F.col("n").alias("a"), "words", F.expr("explode(sequence(1, size(words) - 1)) as k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        F.expr("array_join(slice(words, 1, k), ' ') as head"),
        F.expr("array_join(slice(words, k + 1, size(words)), ' ') as tail"),
    )
    counts = frequent.where("phrase != ''")
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
    score = F.expr("(2000000 * cast(a as decimal(25, 0))) div (cast(l as decimal(25, 0)) + cast(r as decimal(25, 0)))")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = found.where("size(words) > 2").select("lang", "n", F.expr(f"explode({_within('words', 2, 'size(words) - 1')}) as phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    apart = F.expr("around is null or 100 * cast(around as decimal(25, 0)) < 80 * cast(a as decimal(25, 0))")
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(apart).select("lang", "phrase", "a", "cut.*")

    # Each share of a language gives up its surplus first, so the last ranking sees a bounded number of rows.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*best))).where(F.col("rank") <= top)
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    sizes = frequent.where("phrase = ''").select("lang", "n")
    return kept.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
