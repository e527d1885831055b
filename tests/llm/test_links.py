"""Components, fingerprints, vector links and top-k search against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from duebook.llm import fingerprints, metric_search, vector_links
from duebook.llm.components import connected_components


def _components(nodes, linked) -> dict:
    """Least reachable node of each, by repeated relaxation over all pairs."""
    least = {n: n for n in nodes}
    while True:
        before = dict(least)
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
        if before == least:
            return least


def test_components_of_random_graphs_and_a_long_chain(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 460)] + [(7, 7)]
    found = connected_components(spark.createDataFrame([*edges, (5, None)], "a long, b long"))
    real = [e for e in edges if e[0] != e[1]]
    assert {r[0]: r[1] for r in found.collect()} == _components({n for e in real for n in e}, real)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_by_its_definition():
    text = "The Quick\tBROWN fox\njumps over É the lazy dog the lazy dog"
    words = "the quick brown fox jumps over É the lazy dog the lazy dog".split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    assert fingerprints.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprints.fingerprint(" two  words ") == xxhash.xxh64_intdigest("two words", 42)
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint(" \n") == 0


def test_fingerprint_links_equal_all_pairs(spark):
    rng, rows = random.Random(2), []
    for start in [rng.getrandbits(64) for _ in range(12)]:
        value = start
        for _ in range(25):  # chains of close fingerprints, copies among them
            rows.append(value)
            value ^= sum(1 << b for b in rng.sample(range(64), rng.choice([0, 1, 2, 2, 3])))
    dense = rng.getrandbits(64) & ~0xFFF
    rows += [dense | low for low in range(0, 4096, 5)]  # one list with hundreds of members
    ids = list(range(len(rows)))
    rng.shuffle(ids)
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in zip(ids, rows, strict=True)]
    prints = spark.createDataFrame(signed, "doc_id long, fingerprint long")
    groups = {r[0]: r[1] for r in fingerprints.link_fingerprints(prints).collect()}
    pairs = [(a, b) for x, (a, v) in enumerate(zip(ids, rows, strict=True)) for b, w in zip(ids[:x], rows[:x], strict=True) if (v ^ w).bit_count() <= 2]
    want = _components(ids, pairs)
    assert all(groups[v] == want[i] for i, v in signed)


def test_shared_bytes_are_tallied_by_position():
    rng = random.Random(3)
    rows = [(rng.getrandbits(64), rng.getrandbits(64) & rng.getrandbits(64) & rng.getrandbits(64)) for _ in range(500)]
    found = fingerprints.shared_bytes(np.array([differing for _, differing in rows], dtype=np.uint64))
    want = [sum(x == y for x, y in zip(v.to_bytes(8), (v ^ differing).to_bytes(8), strict=True)) for v, differing in rows]
    assert found.tolist() == want


@pytest.mark.parametrize("max_bits", [1, 2])
def test_long_lists_are_filed_again_and_lose_no_link(spark, monkeypatch, max_bits):
    monkeypatch.setattr(fingerprints, "LONGEST_LIST", 8)
    rng = random.Random(max_bits)
    values = {0xABCD << 48 | sum(1 << b for b in rng.sample(range(40), rng.choice([1, 2, 3, 4]))) for _ in range(250)}
    rows = list(enumerate(sorted(values, key=lambda v: v % 1009)))
    signed = [(i, v - (1 << 64)) for i, v in rows]
    found = dict(fingerprints.link_fingerprints(spark.createDataFrame(signed, "doc_id long, fingerprint long"), max_bits).collect())
    pairs = [(i, j) for i, v in rows for j, w in rows[:i] if (v ^ w).bit_count() <= max_bits]
    want = _components([i for i, _ in rows], pairs)
    assert len(set(want.values())) > 1 and {i: found[v] for i, v in signed} == want


def test_near_duplicates_with_odd_rows(spark):
    docs = spark.createDataFrame(
        [(3, "one two three four", 1), (2, "ONE two  three four", 1), (9, None, 1), (8, "", 1), (None, "alone here now", 1),
         (None, "one two three four", 1), (5, "something else entirely", 1), (5, "something else entirely", 1)],
        "doc_id long, text string, component int",
    )
    found = [(r["doc_id"], r["component_id"]) for r in fingerprints.near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted([(3, 2), (2, 2), (9, 8), (8, 8), (None, None), (None, 2), (5, 5), (5, 5)], key=str)
    kept = fingerprints.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == sorted([2, 8, None, 5], key=str)
    assert fingerprints.keep_one_of_each(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + rng.normal(scale=0.25, size=16)).tolist(), i % 2) for i in range(420)]
    rows += [(500 + i, rows[4][1], 0) for i in range(30)]  # a group of copies
    rows += [(600, None, 0), (601, [0.0] * 16, 0), (602, [float("nan")] * 16, 0), (603, [1.0] * 15 + [None], 0), (604, rows[0][1], None)]
    rows += [(605, [], 0), (606, [1.0, 2.0], 0), (None, rows[3][1], 1)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_vector_links_equal_all_pairs(vectors, monkeypatch):
    monkeypatch.setattr(vector_links, "PAGE_ROWS", 20)
    monkeypatch.setattr(vector_links, "TILE_PAGES", 2)
    rows, table = vectors
    usable = [(i, np.float32(v).astype(float), label) for i, v, label in rows if i is not None and v and None not in v and label is not None]
    usable = [(i, v / np.linalg.norm(v), label) for i, v, label in usable if np.isfinite(v).all() and v.any()]
    pairs = [(a, b) for x, (a, v, k) in enumerate(usable) for b, w, m in usable[:x] if k == m and len(v) == len(w) and v @ w >= 0.93]
    want = _components([i for i, _, _ in usable], pairs)
    links = {i: sum(i in p for p in pairs) for i in want}
    found = vector_links.link_vectors(table, 0.93).collect()
    assert len(found) == len(rows) and len(pairs) > 500
    for r in found:
        i = r["vec_id"]
        assert (r["n_links"], r["component_id"], r["kept"]) == (links.get(i, 0), want.get(i, i), want.get(i, i) == i)


def test_page_pairs_of_a_large_strip_are_shared_out(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "TILE_PAGES", 4)
    counts = {3: 30, 4: 9, 6: 1}  # pages of each strip
    rows = [
        (1, 8, 0, strip, page, n, counts.get(strip - 1, 0), counts.get(strip + 1, 0), b"", b"", b"")
        for strip, n in counts.items()
        for page in range(n)
    ]
    pairs = vector_links.page_pairs(spark.createDataFrame(rows, vector_links.PAGE)).collect()
    found = sorted((r["strip"] - r["step"], r["page"], r["strip"], r["page_b"]) for r in pairs)
    pages = [(strip, page) for strip, n in counts.items() for page in range(n)]
    assert found == sorted((*a, *b) for a in pages for b in pages if (a[0] == b[0] and a <= b) or a[0] + 1 == b[0])
    tiles = Counter((r["strip"], r["step"], r["tile"], r["tile_b"]) for r in pairs)
    assert max(tiles.values()) == 16 and len(tiles) > 50
    monkeypatch.setattr(vector_links, "MOST_TILES", 3)
    fewer = vector_links.page_pairs(spark.createDataFrame(rows, vector_links.PAGE)).collect()
    assert sorted((r["strip"] - r["step"], r["page"], r["strip"], r["page_b"]) for r in fewer) == found
    assert max(r["tile"] for r in fewer) == 2


def test_top_matches_equal_a_full_scan(vectors, monkeypatch):
    monkeypatch.setattr(metric_search, "TREE_ROWS", 100)
    monkeypatch.setattr(metric_search, "QUERY_ROWS", 7)
    monkeypatch.setattr(metric_search, "NODE_ROWS", 8)
    rows, table = vectors
    whole = metric_search.whole_numbers(table)
    usable = {i: np.floor(1024 * np.float32(v).astype(float)) for i, v, _ in rows if i is not None and v and None not in v}
    usable = {i: v for i, v in usable.items() if np.isfinite(v).all()}
    found = metric_search.top_matches(whole, whole.where("vec_id % 20 = 0"), k=10)
    got: dict = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for q in (i for i in usable if i % 20 == 0):
        scores = sorted((-int(v @ usable[q]), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
        assert got[q] == [(i, -s) for s, i in scores[:10]]


def test_repeated_rows_count_once_in_top_matches(spark):
    rows = [(i, [float(i), 1.0]) for i in range(30)]
    whole = metric_search.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    queries = whole.where("vec_id in (3, 29)")
    often = queries
    for _ in range(4):
        often = often.unionByName(often)
    once = sorted(metric_search.top_matches(whole, queries, k=10).collect())
    assert [r["vec_id"] for r in once if r["query_id"] == 29] == list(range(28, 18, -1))
    assert sorted(metric_search.top_matches(whole, often, k=10).collect()) == once
    assert sorted(metric_search.top_matches(whole.unionByName(whole).unionByName(often), queries, k=10).collect()) == once


def test_queries_are_dealt_to_the_trees_by_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(metric_search, "TREE_ROWS", 10)
    rows = [(i, [float(i), 1.0]) for i in range(40)]
    whole = metric_search.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = metric_search.top_matches(whole, whole.where("vec_id % 20 = 0"), k=3)
    assert found.count() == 6
    # A broadcast would gather a copy of every query for every tree on the driver.
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_empty_vector_tables(vectors):
    _, table = vectors
    none = metric_search.whole_numbers(table.limit(0))
    assert metric_search.top_matches(none, none).count() == 0
    assert vector_links.link_vectors(table.limit(0)).count() == 0
