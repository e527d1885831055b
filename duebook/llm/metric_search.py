"""Exact top-k search by inner product in M-trees.

Rows are dealt into trees of bounded size, each built in one task and stored
as one row. A node knows its centre, the radius that covers everything below
it and its distance from the parent's centre. Many queries descend together,
nearest child first, and each leaves the nodes that cannot beat its k-th best
score. Before a distance is computed, the triangle inequality over the stored
parent distance is tried, which often rules the node out.

Inner products become distances by one more coordinate: with M the greatest
length in a tree, (x, sqrt(M^2 - |x|^2)) is the nearer to (q, 0) the greater
the inner product of x and q.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.llm.common import written

TREE_ROWS = 32768
NODE_ROWS = 256
FANOUT = 8
BAND_TREES = 8
LEAST_BANDS = 32
QUERY_ROWS = 32768
_TOGETHER = 1024
_ROUNDING = 1e-5


@dataclass
class Tree:
    """An M-tree in flat arrays. Node n has centre, radius, distance to its parent's centre, and either children or rows."""

    ids: np.ndarray
    rows: np.ndarray
    length: float
    centres: np.ndarray
    radii: np.ndarray
    from_parent: np.ndarray
    below: list[np.ndarray]
    leaf: list[bool]


def build_tree(ids: np.ndarray, rows: np.ndarray) -> Tree:
    """The tree of integer vectors; rows are split around far-apart centres until a node's rows fit its page."""
    squares = (rows * rows).sum(1)
    length = math.sqrt(float(squares.max()))
    points = np.column_stack([rows, np.sqrt(np.maximum(length**2 - squares, 0))])
    centres, radii, from_parent, below, leaf = [], [], [], [], []

    def add(members: np.ndarray, parent: np.ndarray | None) -> int:
        centre = points[members].mean(0)
        away = np.linalg.norm(points[members] - centre, axis=1)
        centres.append(centre)
        radii.append(float(away.max()))
        from_parent.append(0.0 if parent is None else float(np.linalg.norm(centre - parent)))
        below.append(members)
        leaf.append(True)
        at = len(centres) - 1
        if len(members) > NODE_ROWS and away.max() > 0:
            seeds, nearest = [int(away.argmax())], np.full(len(members), np.inf)
            owner = np.zeros(len(members), dtype=int)
            for k in range(FANOUT):
                d = np.linalg.norm(points[members] - points[members[seeds[-1]]], axis=1)
                owner[d < nearest] = k
                nearest = np.minimum(nearest, d)
                seeds.append(int(nearest.argmax()))
            parts = [members[owner == k] for k in range(FANOUT) if (owner == k).any()]
            if len(parts) > 1:
                below[at], leaf[at] = np.array([add(part, centre) for part in parts]), False
        return at

    add(np.arange(len(ids)), None)
    return Tree(ids, rows, length, np.array(centres), np.array(radii), np.array(from_parent), below, leaf)


@dataclass
class Best:
    """The best matches so far of some queries, best first; places not yet taken score minus infinity."""

    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def none(cls, queries: int, k: int) -> Best:
        return cls(np.full((queries, k), -np.inf), np.full((queries, k), np.iinfo("int64").max))

    def add(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in a match for each query of ``at``, which may repeat; ties go to the smaller id."""
        k, changed = self.scores.shape[1], np.unique(at)
        at = np.concatenate([np.repeat(changed, k), at])
        scores = np.concatenate([self.scores[changed].ravel(), scores])
        ids = np.concatenate([self.ids[changed].ravel(), ids])
        order = np.lexsort((ids, -scores, at))
        first = np.searchsorted(at[order], changed)
        kept = order[first[:, None] + np.arange(k)]
        self.scores[changed], self.ids[changed] = scores[kept], ids[kept]


def search_tree(tree: Tree, query_ids: np.ndarray, queries: np.ndarray, best: Best) -> None:
    """Bring into ``best`` the tree's rows that belong there; a query never matches its own id."""
    lengths = (queries * queries).sum(1)
    squares = lengths + tree.length**2
    slack = _ROUNDING * (1 + np.sqrt(squares))

    def reach(at: np.ndarray) -> np.ndarray:
        """How far from each query a row may lie and still be among its best."""
        return np.sqrt(np.maximum(squares[at] - 2 * best.scores[at, -1], 0)) + slack[at]

    def distances(at: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        centres = tree.centres[nodes]
        apart = lengths[at, None] + (centres * centres).sum(1) - 2 * queries[at] @ centres[:, :-1].T
        return np.sqrt(np.maximum(apart, 0))

    def compare(rows: np.ndarray, at: np.ndarray) -> None:
        scores = queries[at] @ tree.rows[rows].T
        q, r = np.nonzero(scores >= best.scores[at, -1][:, None])
        scores, ids, q = scores[q, r], tree.ids[rows[r]], at[q]
        better = (scores > best.scores[q, -1]) | (ids < best.ids[q, -1])
        better &= ids != query_ids[q]
        if better.any():
            best.add(q[better], scores[better], ids[better])

    def visit(node: int, at: np.ndarray, distance: np.ndarray) -> None:
        below = tree.below[node]
        if tree.leaf[node]:
            for start in range(0, len(below), NODE_ROWS):
                compare(below[start : start + NODE_ROWS], at)
            return
        possible = np.abs(distance[:, None] - tree.from_parent[below]) - tree.radii[below] <= reach(at)[:, None]
        below, possible = below[possible.any(0)], possible[:, possible.any(0)]
        away = distances(at, below)
        least = away - tree.radii[below]
        for child in np.argsort(least.mean(0)):
            near = possible[:, child] & (least[:, child] <= reach(at))
            if near.any():
                visit(below[child], at[near], away[near, child])

    everyone = np.arange(len(queries))
    visit(0, everyone, distances(everyone, np.array([0]))[:, 0])


def whole_numbers(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, vector, size) with each component x as floor(scale * x), packed as doubles.

    Rows without an id or a vector, and vectors with a null or non-finite
    component, are left out. Sums stay below 2^53, so scores are exact.
    """

    @F.pandas_udf("binary")
    def pack(rows: pd.Series) -> pd.Series:
        return pd.Series([np.floor(scale * np.array(r, dtype=float)).tobytes() for r in rows], dtype=object)

    usable = F.expr("vec_id is not null and embedding is not null and size(embedding) > 0")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    kept = embeddings.where(usable & finite)
    return kept.select(F.col("vec_id").cast("long"), pack("embedding").alias("vector"), F.size("embedding").alias("size"))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors)).reshape(len(vectors), -1)


def _compact(matrix: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest type that holds them all."""
    greatest = np.abs(matrix).max(initial=0)
    return matrix.astype("int16" if greatest < 2**15 else "int32" if greatest < 2**31 else "float64")


def build_index(vectors: DataFrame, trees: int) -> DataFrame:
    """(size, tree, content): ``vectors`` dealt into ``trees`` M-trees for each vector length, equal rows once."""

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["vec_id", "vector"]).sort_values("vec_id")
        tree = build_tree(rows["vec_id"].to_numpy("int64"), _matrix(rows["vector"]))
        tree.rows = _compact(tree.rows)
        return pd.DataFrame([[*key, pickle.dumps(tree)]], columns=["size", "tree", "content"])

    dealt = vectors.withColumn("tree", F.expr(f"pmod(xxhash64(vec_id, 1), {trees})"))
    return dealt.groupBy("size", "tree").applyInPandas(build, "size int, tree long, content binary")


def _pack_queries(queries: DataFrame, blocks: int) -> DataFrame:
    """(size, block, content): the queries of each vector length dealt into ``blocks`` blocks."""

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        content = pickle.dumps((rows["vec_id"].to_numpy("int64"), _compact(_matrix(rows["vector"]))))
        return pd.DataFrame([[*key, content]], columns=["size", "block", "content"])

    dealt = queries.withColumn("block", F.expr(f"pmod(xxhash64(vec_id, 2), {blocks})"))
    return dealt.groupBy("size", "block").applyInPandas(pack, "size int, block long, content binary")


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` best inner products among ``vectors`` of its length.

    Trees are gathered into bands and queries into blocks, and every band
    meets every block in a task of its own. Both are dealt by a shuffle, so a
    task holds one band and one block, and neither side is ever gathered in
    one place. What a query found in one tree narrows its search of the next.
    Each band returns k rows a query, and the best k of those are kept. A row
    never matches its own id. Repeated rows count once, as queries and as
    matches. Where an id has several different vectors, each can match, and
    the shortest and least of them is the query.
    """
    queries = queries.groupBy("vec_id").agg(F.min(F.struct("size", "vector")).alias("query")).select("vec_id", "query.*")
    trees = max(1, math.ceil(vectors.count() / TREE_ROWS))
    blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))
    bands = max(math.ceil(trees / BAND_TREES), min(trees, LEAST_BANDS))
    index = written(build_index(vectors, trees), "metric-search").withColumn("band", F.expr(f"tree % {bands}"))
    packed = written(_pack_queries(queries, blocks), "metric-search")

    def search(key: tuple, band: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(band) and len(block):
            ids, rows = pickle.loads(block["content"].iloc[0])
            best = Best.none(len(ids), k)
            for content in band["content"]:
                tree = pickle.loads(content)
                tree.rows = tree.rows.astype(float)
                for start in range(0, len(ids), _TOGETHER):
                    part = slice(start, start + _TOGETHER)
                    search_tree(tree, ids[part], rows[part].astype(float), Best(best.scores[part], best.ids[part]))
            q, place = np.nonzero(best.scores > -np.inf)
            found = {"query_id": ids[q], "vec_id": best.ids[q, place], "score": best.scores[q, place].astype("int64")}
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    def every(name: str, n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias(name)

    cell = ["size", "band", "block"]
    left = index.select("size", "band", every("block", blocks), "content").groupBy(*cell)
    right = packed.select("size", every("band", bands), "block", "content").groupBy(*cell)
    found = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
