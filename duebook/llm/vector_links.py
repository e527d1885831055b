"""Near-duplicate vectors by a join over low-dimensional parts of rotated vectors.

Vectors of unit length are rotated and split into blocks. Where two lie
within a squared distance, at least one block lies within its share of it.
For each block, vectors are filed in strips along the block's first
coordinate, as wide as that share allows, so partners lie in the same strip
or the next. Candidates of any block are then verified by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.llm.common import written
from duebook.llm.components import connected_components

BLOCKS = 4
PAGE_ROWS = 1024
TILE_PAGES = 8
MOST_TILES = 16
_SLACK = 1e-6
PAGE = (
    "label int, size int, block int, strip long, page long, pages long, pages_before long, pages_after long, "
    "nodes binary, copies binary, vectors binary"
)


@lru_cache(maxsize=4)
def _rotation(size: int) -> np.ndarray:
    """A fixed rotation, which spreads every direction over all blocks."""
    return np.linalg.qr(np.random.default_rng(5).normal(size=(size, size)))[0]


def _blocks(size: int) -> list[slice]:
    edges = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)
    return [slice(int(a), int(b)) for a, b in zip(edges, edges[1:], strict=False)]


def _shares(size: int, least_cosine: float) -> list[float]:
    """Each block's share of the squared distance 2 - 2 cosine, in proportion to its width."""
    budget = 2 - 2 * least_cosine + _SLACK
    return [budget * (b.stop - b.start) / size for b in _blocks(size)]


def _strips(vectors: np.ndarray, least_cosine: float) -> np.ndarray:
    """Per row of unit vectors, the strip of each block."""
    size = vectors.shape[1]
    turned = vectors @ _rotation(size)
    widths = np.sqrt(_shares(size, least_cosine)) * (1 + _SLACK)
    return np.floor(turned[:, [b.start for b in _blocks(size)]] / widths).astype(np.int64)


def page_links(a: tuple, b: tuple | None, block: int, least_cosine: float) -> tuple[pd.DataFrame, list[tuple[int, int]]]:
    """Links between two pages, or within one if ``b`` is None, that ``block`` finds and no earlier block does.

    A page is (node ids, copies of each, unit vectors). Returns how many
    vectors each node gains as links, and edges that tie the linked nodes
    together, fewer than there are nodes.
    """
    same, b = b is None, a if b is None else b
    size = a[2].shape[1]
    rotation, blocks, shares = _rotation(size), _blocks(size), _shares(size, least_cosine)
    left, right = a[2] @ rotation, b[2] @ rotation
    x, y = left[:, blocks[block]], right[:, blocks[block]]
    apart = (x * x).sum(1)[:, None] + (y * y).sum(1)[None, :] - 2 * (x @ y.T)
    i, j = np.nonzero(apart <= shares[block] + _SLACK)
    if same:
        i, j = i[i < j], j[i < j]
    kept = []
    for at in range(0, len(i), 1 << 15):
        p, q = i[at : at + (1 << 15)], j[at : at + (1 << 15)]
        square = (left[p] - right[q]).round(12) ** 2
        within = np.array([square[:, s].sum(1) <= share for s, share in zip(blocks, shares, strict=True)])
        near = (a[2][p] * b[2][q]).sum(1) >= least_cosine
        found = near & (within.argmax(0) == block) & within.any(0)
        kept.append(np.stack([p[found], q[found]]))
    i, j = np.concatenate(kept, axis=1) if kept else (i, j)
    nodes = np.concatenate([a[0], b[0]])
    gained = np.concatenate([np.bincount(i, b[1][j], len(a[0])), np.bincount(j, a[1][i], len(b[0]))]).astype(np.int64)
    least, j = nodes.copy(), j + len(a[0])
    if same:
        j = j - len(a[0])
    while True:
        before = least.copy()
        np.minimum.at(least, i, least[j])
        np.minimum.at(least, j, least[i])
        if (before == least).all():
            break
    links = pd.DataFrame({"node": nodes, "links": gained})
    return links[links["links"] > 0], [(int(n), int(m)) for n, m in zip(nodes, least, strict=True) if n != m]


def _pages(classes: DataFrame, least_cosine: float) -> DataFrame:
    """Pages of about ``PAGE_ROWS`` vectors per label, vector size, block and strip.

    Each knows how many pages its own strip, the one before and the one after have.
    """

    @F.pandas_udf("array<long>")
    def strips(vectors: pd.Series) -> pd.Series:
        out = []
        for vector in vectors:
            out.append(_strips(np.frombuffer(vector)[None, :], least_cosine)[0])
        return pd.Series(out, dtype=object)

    filed = classes.select("label", F.octet_length("vector").alias("size"), "node", "copies", "vector", F.posexplode(strips("vector")).alias("block", "strip"))
    filed = written(filed, "vector-links")
    strip = ["label", "size", "block", "strip"]
    counts = filed.groupBy(*strip).agg(F.ceil(F.count("*") / PAGE_ROWS).alias("pages"))
    along = Window.partitionBy(*strip[:-1]).orderBy("strip")
    before, after = (F.coalesce(F.sum("pages").over(along.rangeBetween(step, step)), F.lit(0)) for step in (-1, 1))
    sizes = written(counts.select(*strip, "pages", before.alias("pages_before"), after.alias("pages_after")), "vector-links")
    page = [F.expr("pmod(xxhash64(node), pages)").alias("page"), "pages", "pages_before", "pages_after"]

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        columns = [rows["node"].to_numpy("int64").tobytes(), rows["copies"].to_numpy("int64").tobytes(), b"".join(rows["vector"])]
        return pd.DataFrame([[*key, *columns]], columns=[*keys, "nodes", "copies", "vectors"])

    keys = [*strip, "page", "pages", "pages_before", "pages_after"]
    return filed.join(sizes, strip).select(*strip, *page, "node", "copies", "vector").groupBy(*keys).applyInPandas(pack, PAGE)


def page_pairs(pages: DataFrame) -> DataFrame:
    """Every pair of pages of the same strip, and of a strip and the next, once.

    The pairs of two strips form a square, which is cut into tiles of up to
    ``TILE_PAGES`` by ``TILE_PAGES`` pairs, or larger ones where a side would
    have more than ``MOST_TILES``. A page is sent to each tile that needs it,
    and each tile can be compared in a task of its own. The bound keeps the
    data sent in proportion to the pages.
    """

    def tiles(count: str) -> str:
        return f"least(ceil({count} / {TILE_PAGES}), {MOST_TILES})"

    key = ["label", "size", "block", "strip", "step", "tile", "tile_b"]
    stepped = pages.withColumn("step", F.explode(F.array(F.lit(0), F.lit(1))))
    own = F.expr(f"page * {tiles('pages')} div pages")
    theirs = F.expr(f"sequence(if(step = 0, tile, 0), {tiles('if(step = 0, pages, pages_after)')} - 1)")
    probes = stepped.where("step = 0 or pages_after > 0").withColumn("tile", own).withColumn("tile_b", F.explode(theirs))
    probes = probes.withColumn("strip", F.col("strip") + F.col("step")).select(*key, "page", "nodes", "copies", "vectors")
    theirs = F.expr(f"sequence(0, if(step = 0, tile_b, {tiles('pages_before')} - 1))")
    other = stepped.where("step = 0 or pages_before > 0").withColumn("tile_b", own).withColumn("tile", F.explode(theirs))
    other = other.select(*key, *(F.col(c).alias(f"{c}_b") for c in ("page", "nodes", "copies", "vectors")))
    return probes.join(other, key).where("step = 1 or page <= page_b")


def link_vectors(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding, label).

    Vectors are compared where their labels are equal and not null. A null or
    zero vector, or one with a null or non-finite component, links with
    nothing, and so do vectors of different lengths. Equal vectors are folded
    into one entry first, so a group of copies is never paired with itself.
    Strips with many vectors are cut into pages and joined page by page, which
    bounds the memory of a task, spreads the work and skips no pair.
    """

    @F.pandas_udf("binary")
    def unit(embeddings: pd.Series) -> pd.Series:
        out = []
        for e in embeddings:
            v = np.array([] if e is None else e, dtype=float)
            scale = np.abs(v).max() if len(v) and np.isfinite(v).all() else 0
            v = v / scale if scale else v
            out.append((v / np.sqrt((v * v).sum())).tobytes() if scale else None)
        return pd.Series(out, dtype=object)

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), unit("embedding").alias("vector"))
    rows = written(rows, "vector-links")
    usable = rows.where("label is not null and vector is not null and vec_id is not null")
    classes = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    classes = written(classes, "vector-links")
    pages = written(_pages(classes, least_cosine), "vector-links")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def page(nodes: bytes, copies: bytes, packed: bytes) -> tuple:
            ids = np.frombuffer(nodes, "int64")
            return ids, np.frombuffer(copies, "int64"), np.frombuffer(packed).reshape(len(ids), -1)

        for batch in batches:
            for r in batch.itertuples():
                own = page(r.nodes, r.copies, r.vectors)
                within = r.step == 0 and r.page == r.page_b
                partner = None if within else page(r.nodes_b, r.copies_b, r.vectors_b)
                gained, edges = page_links(own, partner, r.block, least_cosine)
                yield pd.DataFrame({"a": gained["node"], "b": None, "links": gained["links"]}).astype({"b": "Int64"})
                yield pd.DataFrame(edges, columns=["a", "b"], dtype="int64").assign(links=0)

    found = written(page_pairs(pages).mapInPandas(compare, "a long, b long, links long"), "vector-links")
    links = found.where("links > 0").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    components = connected_components(found.where("links = 0").select("a", "b"), "vector-links")
    joined = classes.join(links, "node", "left").join(components, "node", "left")
    joined = joined.select(
        "label",
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    result = rows.join(written(joined, "vector-links"), ["label", "vector"], "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id",
        F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
