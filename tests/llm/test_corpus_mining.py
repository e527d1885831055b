"""Phrases, resampling and repeated lines against brute force, on small rows made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from duebook.llm import line_runs, phrases, resampling

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _documents(seed: int, n: int = 120) -> list[tuple]:
    """Made-up texts over few words, so that phrases, lines and words repeat; odd rows among them."""
    rng = random.Random(seed)
    words = ["Ab", "cd", "É", "ef", "gh", "x1", "ÿz", "I", "New", "York", "of", "the"]
    rows = []
    for i in range(n):
        text = ""
        for _ in range(rng.randrange(1, 60)):
            text += rng.choice(["New York", "of the", *words]) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n", " \r\n", " "])
        rows.append((i * 7 % n, text, rng.choice(["en", "de", None]), 1))
    long = "one two three four five " * 90
    return [*rows, (1000, None, "en", 1), (1001, "", None, 1), (1002, " \n.\n ", "en", 1), (1003, long, "en", 1), (1003, long, "en", 1), (None, long, "de", 1)]


SCHEMA = "doc_id long, text string, lang string, score int"


def _phrases_by_brute_force(rows, least, top):
    counts, sizes = {}, Counter()
    for _, text, lang, _ in rows:
        held = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(SMALL)):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            held.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = []
    for lang, held in counts.items():
        best = []
        for words, a in held.items():
            if len(words) < 2 or a < least:
                continue
            around = [n for other, n in held.items() if len(other) > len(words) and n >= least and 100 * n >= 80 * a
                      and any(other[i : i + len(words)] == words for i in range(len(other) - len(words) + 1))]
            if not around:
                cuts = [(2000000 * a // (held[words[:k]] + held[words[k:]]), k) for k in range(1, len(words))]
                score, k = min(cuts)
                best.append((-score, -a, " ".join(words).encode(), held[words[:k]], held[words[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("at_once", [1 << 20, 64])
def test_phrases_equal_brute_force(spark, monkeypatch, at_once):
    rows = _documents(3)
    monkeypatch.setattr(phrases, "TEXT_AT_ONCE", at_once)
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), least=8, top=15)
    assert sorted(tuple(r) for r in found.collect()) == _phrases_by_brute_force(rows, 8, 15)


def test_long_texts_are_read_in_parts_without_loss(monkeypatch):
    monkeypatch.setattr(phrases, "TEXT_AT_ONCE", 50)
    text = " ".join(f"w{i % 37}{'.' * (i % 11 == 0)}" for i in range(500)) + " " + "y" * 300 + " end"
    parts = list(phrases._parts(text))
    assert len(parts) > 20
    fresh = [part[start:].split() for part, start in parts]
    assert [w for words in fresh for w in words] == text.replace(".", " ").encode().split()
    assert all(len(part[:start].split()) >= 3 for part, start in parts[1:-1])


def test_no_phrases_without_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrases.collocations(spark.createDataFrame([(1, "one two", "en", 1)], SCHEMA)).count() == 0


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(4)
    keys = np.concatenate([rng.zipf(1.3, 40_000) % 5000, rng.integers(0, 1 << 40, 40_000)]).astype(np.uint64)
    least = 60
    summary = phrases.Summary(len(keys) // least + 1)
    for part in np.array_split(rng.permutation(keys), 37):
        summary.add(*np.unique(part, return_counts=True))
    summary.settle()
    counts = Counter(keys.tolist())
    held = dict(zip(summary.keys.tolist(), summary.counts.tolist(), strict=True))
    assert len(held) <= summary.capacity and 0 < summary.error < least
    assert all(counts[k] - summary.error <= n <= counts[k] for k, n in held.items())
    assert {k for k, n in counts.items() if n >= least} <= set(held)


def _resampled_by_brute_force(rows, target, longest, percent=10):
    def buckets(text):
        words = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(SMALL))
        runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]

    s, t = Counter(), Counter()
    for _, text, _, _ in rows:
        s.update(buckets(text)[1])
    for text in target:
        t.update(buckets(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    out = []
    for doc_id, text, _, _ in rows:
        words, found = buckets(text)
        weight = sum(map(gain, found))
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(found), weight, score, None, words >= 20 and score is not None])
    able = sorted((r for r in out if r[5]), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = rank
    return sorted([tuple(r[:5]) for r in out], key=str)


@pytest.mark.parametrize(("longest", "at_once"), [(1, 1 << 20), (2, 40)])
def test_resampling_equals_brute_force(spark, monkeypatch, longest, at_once):
    monkeypatch.setattr(resampling, "TEXT_AT_ONCE", at_once)
    rows, target = _documents(5), ["New York of the x1", None, "ÿz ÿz New York"]
    docs, like = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resample(docs.repartition(3), like, longest=longest)
    assert sorted([tuple(r) for r in found.collect()], key=str) == _resampled_by_brute_force(rows, target, longest)


def test_resampling_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(docs, docs).count() == 0


def test_radix_sort_of_ties_and_extreme_numbers(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_BITS", 4)
    rng = random.Random(6)
    rows = [(rng.choice([-3, 0, 5, 1 << 20]), rng.choice([-(1 << 63), -1, 0, 7, (1 << 63) - 1])) for _ in range(300)]
    found = resampling.radix_sorted(spark.createDataFrame(rows, "a long, b long").repartition(5), ["a", "b"]).collect()
    assert [(r["a"], r["b"]) for r in sorted(found, key=lambda r: r["place"])] == sorted(rows)
    assert sorted(r["place"] for r in found) == list(range(300))
    same = resampling.radix_sorted(spark.createDataFrame([(1,)] * 20, "a long"), ["a"])
    assert sorted(r["place"] for r in same.collect()) == list(range(20))


def _lines_by_brute_force(rows, length, documents):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(SMALL)
    holders = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n") if doc_id is not None else []:
            if len(key(line)) >= length:
                holders.setdefault(key(line), set()).add(doc_id)
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        gone = [doc_id is not None and len(held := holders.get(key(x), ())) >= documents and doc_id < max(held) for x in lines]
        out.append((doc_id, "\n".join(x for x, g in zip(lines, gone, strict=True) if not g), len(lines), sum(gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("batches", [2, 7])
def test_repeated_lines_equal_brute_force(spark, batches):
    rng = random.Random(7)
    lines = [f"{'Ünder the hood of ' * rng.randrange(1, 3)}{k}" for k in range(40)]
    rows = []
    for i in range(150):
        picked = [rng.choice(["", " ", "\t"]) + (x.upper() if rng.random() < 0.2 and x.isascii() else x) + rng.choice(["", " \r", "\x0b"])
                  for x in rng.choices(lines, weights=[1 / (k + 1) for k in range(40)], k=rng.randrange(8))]
        rows.append((i * 11 % 150, "\n".join(picked), i, "kept"))
    rows += [(400, None, 1, "x"), (401, "", 1, "x"), (None, lines[0], 1, "x"), (3, lines[0], 1, "x"), (3, lines[0], 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines int, lines string")
    found = line_runs.drop_repeated_lines(docs, least_length=20, least_documents=5, batches=batches)
    assert found.columns == ["doc_id", "text", "lines", "n_lines", "n_dropped"]
    got = sorted([(r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in found.collect()], key=str)
    assert got == _lines_by_brute_force(rows, 20, 5)
    assert any(r[3] for r in got)


def test_repeated_lines_of_an_empty_table(spark):
    assert line_runs.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
