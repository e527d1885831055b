"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of its letter n-grams, scaled to length 1. The
fit clusters each language's vectors into a few centroids; a text gets the
language of the centroid with the highest cosine. Each centroid also keeps
how far its own members lie from it, and a text farther away than that is
marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.llm.common import held_out

UNDETERMINED = "und"
BITS = 12
CHUNK = 1 << 20
_ODD = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], dtype=np.uint32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Per code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def gram_counts(text: str | None) -> np.ndarray:
    """Counts of the hashed 1- to 3-letter sequences of a whole text, in lower case.

    Everything but letters counts as a word boundary. Long texts are read in
    chunks that overlap by two characters, so no sequence is lost.
    """
    counts = np.zeros(1 << BITS)
    text = (text or "").lower()
    for start in range(0, len(text), CHUNK):
        codes = np.frombuffer(text[start : start + CHUNK + 2].encode("utf-32-le", "replace"), dtype="<u4")
        codes = np.where(_letters()[codes], codes, 0).astype(np.uint32)
        first = np.concatenate([codes, np.zeros(2, np.uint32)])
        size = min(CHUNK, len(codes))
        a, b, c = first[:size], first[1 : size + 1], first[2 : size + 2]
        one = a * _ODD[0]
        two = one + b * _ODD[1]
        three = two + c * _ODD[2]
        inside = (a > 0) | (b > 0)
        for grams, kept in ((one, a > 0), (two, inside), (three, inside)):
            counts += np.bincount(grams[kept] >> (32 - BITS), minlength=1 << BITS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Centroids of unit length, the language of each, its reach (least accepted cosine) and the IDF weights."""

    languages: tuple[str, ...]
    centroids: np.ndarray
    reach: np.ndarray
    idf: np.ndarray

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """Language, cosine and rejection of each text; ``und`` with score 0 where there are no letters."""
        out = []
        for text in texts:
            vector = gram_counts(text) * self.idf
            norm = np.sqrt(vector @ vector)
            if not norm or not self.languages:
                out.append((UNDETERMINED, 0.0, True))
                continue
            cosines = self.centroids @ (vector / norm)
            best = int(cosines.argmax())
            score = float(min(max(cosines[best], 0.0), 1.0))
            out.append((self.languages[best], score, bool(score < self.reach[best])))
        return pd.DataFrame(out, columns=["lang_pred", "score", "rejected"])


def _cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means, begun at vectors far from each other."""
    centroids = [vectors.mean(0)]
    while len(centroids) < min(k, len(vectors)):
        nearest = np.max(vectors @ np.array(centroids).T, axis=1)
        centroids.append(vectors[int(nearest.argmin())])
    centres = np.array(centroids)
    for _ in range(rounds):
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
        own = (vectors @ centres.T).argmax(1)
        centres = np.array([vectors[own == j].mean(0) if (own == j).any() else centres[j] for j in range(len(centres))])
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)


def fit_vectors(languages: list[str], counts: np.ndarray, per_language: int = 4, outside: float = 0.005) -> LanguageModel:
    """The model of labelled count vectors; ``outside`` is the share of a centroid's members left out of its reach."""
    filled = counts.sum(1) > 0 if len(counts) else np.zeros(0, bool)
    counts, names = counts[filled], np.array(languages, dtype=object)[filled]
    if not len(counts):
        return LanguageModel((), np.zeros((0, 1 << BITS)), np.zeros(0), np.ones(1 << BITS))
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1
    vectors = counts * idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels, centroids, reach = [], [], []
    for name in sorted(set(names)):
        own = vectors[names == name]
        centres = _cluster(own, per_language)
        cosines = own @ centres.T
        for j, centre in enumerate(centres):
            members = cosines[cosines.argmax(1) == j, j]
            labels.append(str(name))
            centroids.append(centre)
            reach.append(float(np.quantile(members, outside)) if len(members) else 1.0)
    return LanguageModel(tuple(labels), np.array(centroids), np.array(reach), idf)


def fit_language_model(docs: DataFrame, rows_per_language: int = 300, centroids: int = 4) -> LanguageModel:
    """Fit on at most ``rows_per_language`` whole texts of each language that are not held out.

    Only ``text`` and a non-null ``lang`` teach the model. The chosen ids are
    few by construction, so they are broadcast and the texts are read once.
    They are the first of each language by a hash of the id. Ids whose hash is
    far beyond that are passed over before any are ranked, so ranking takes about
    four times ``rows_per_language`` ids of a language however many it has.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    # One row a language, fewer than the chosen texts that fit takes in memory.
    usable = usable.select("doc_id", "lang").join(F.broadcast(usable.groupBy("lang").count()), "lang")
    share = F.xxhash64("doc_id").cast("double") / 2.0**64 + 0.5
    usable = usable.where(share * F.col("count") <= 4 * rows_per_language + 100)
    chosen = usable.select("doc_id", "lang", F.row_number().over(order).alias("n")).where(F.col("n") <= rows_per_language)

    @F.pandas_udf("binary")
    def packed_counts(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: gram_counts(t).astype("<f4").tobytes())

    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(chosen.select("doc_id", "lang")), "doc_id"
    )
    rows = sample.select("lang", packed_counts("text").alias("counts")).collect()
    rows.sort(key=lambda r: (r.lang, bytes(r.counts)))
    counts = np.array([np.frombuffer(r.counts, "<f4") for r in rows]).reshape(-1, 1 << BITS)
    return fit_vectors([r.lang for r in rows], counts.astype(float), centroids)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``language``: the predicted language, its cosine as score and whether it was rejected.

    Null and letterless texts are ``und`` with score 0. Every row is kept, in
    one pass without a shuffle.
    """

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield model.predict(list(texts))

    return docs.withColumn("language", predict("text"))
