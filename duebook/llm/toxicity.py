"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its words and the beginnings of its longer words, hashed.
The fit keeps the terms that tell toxic from other documents and learns for
each a weight and a short vector; the product of two terms' vectors is the
weight of their meeting in one text, so an insult can weigh more beside the
mention of a group than either does alone.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.common import labelled_sample, sample_texts

BUCKETS = 1 << 24
BEGINNINGS = (5, 6, 7)
REMEMBERED = 400_000
_WORD = re.compile(r"\w+")


def word_terms(word: str) -> list[int]:
    """Hashed terms of one word: itself, and its first letters where it is longer."""
    parts = [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)]
    return [zlib.crc32(p.encode("utf-8", "replace")) % BUCKETS for p in parts]


def text_terms(text: str | None) -> np.ndarray:
    """The distinct hashed terms of a whole text, in order."""
    words = set(_WORD.findall((text or "").lower()))
    return np.unique(np.fromiter((t for w in words for t in word_terms(w)), dtype=np.uint32))


@dataclass
class FactorizationMachine:
    """Bias, and per kept term a weight and a vector of pairwise factors."""

    terms: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    _seen: dict[str, tuple[int, ...]] = field(default_factory=dict)

    def _active(self, word: str) -> tuple[int, ...]:
        found = tuple(self.terms[t] for t in word_terms(word) if t in self.terms)
        if len(self._seen) >= REMEMBERED:
            self._seen.clear()
        self._seen[word] = found
        return found

    def score(self, text: str | None) -> float:
        """Probability of label 1 for a whole text; the bias alone decides on an empty one."""
        active: set[int] = set()
        for word in set(_WORD.findall((text or "").lower())):
            found = self._seen.get(word)
            active.update(self._active(word) if found is None else found)
        x = sorted(active)
        v = self.factors[x]
        pairs = 0.5 * float((v.sum(0) ** 2 - (v**2).sum(0)).sum())
        logit = self.bias + float(self.weights[x].sum()) + pairs
        return float(1 / (1 + np.exp(-np.clip(logit, -35, 35))))


def fit_terms(
    documents: list[np.ndarray], y: np.ndarray, kept_terms: int = 512, factors: int = 4, steps: int = 300, decay: float = 1e-3
) -> FactorizationMachine:
    """Fit on hashed term sets and 0/1 labels, by full-batch Adam from a fixed seed.

    Terms are ranked by how far their document rates in the two classes lie
    apart, in standard errors; terms of fewer than three documents are noise.
    With no labels, or one class only, the answer is the smoothed base rate.
    """
    y = np.asarray(y, dtype=float)
    n, positive = len(y), float(y.sum())
    bias = float(np.log((positive + 0.5) / (n - positive + 0.5))) if n else 0.0
    if not 0 < positive < n:
        return FactorizationMachine({}, bias, np.zeros(0), np.zeros((0, factors)))
    every = np.concatenate(documents)
    terms, inverse = np.unique(every, return_inverse=True)
    owner = np.repeat(np.arange(n), [len(d) for d in documents])
    in_1 = np.bincount(inverse, weights=y[owner], minlength=len(terms))
    in_all = np.bincount(inverse, minlength=len(terms))
    rate_1, rate_0 = in_1 / positive, (in_all - in_1) / (n - positive)
    pooled = in_all / n
    z = (rate_1 - rate_0) / np.sqrt(pooled * (1 - pooled) * (1 / positive + 1 / (n - positive)) + 1e-9)
    z[in_all < 3] = 0
    chosen = np.argsort(-np.abs(z), kind="stable")[:kept_terms]
    chosen = chosen[np.abs(z[chosen]) > 3]
    column = np.full(len(terms), -1)
    column[chosen] = np.arange(len(chosen))
    x = np.zeros((n, len(chosen)), dtype=np.float32)
    hit = column[inverse] >= 0
    x[owner[hit], column[inverse[hit]]] = 1

    rng = np.random.default_rng(7)
    params = [np.array([bias]), np.zeros(len(chosen)), rng.normal(0, 0.02, (len(chosen), factors))]
    params, y = [p.astype(np.float32) for p in params], y.astype(np.float32)
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        b, w, v = params
        summed = x @ v
        logit = b[0] + x @ w + 0.5 * ((summed**2).sum(1) - x @ (v**2).sum(1))
        error = (1 / (1 + np.exp(-np.clip(logit, -35, 35))) - y) / n
        grads = [
            np.array([error.sum()], np.float32),
            x.T @ error + decay * w / max(len(chosen), 1) ** 0.5,
            x.T @ (error[:, None] * summed) - v * (x.T @ error)[:, None] + decay * v,
        ]
        for i, g in enumerate(grads):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            move = (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
            params[i] = (params[i] - 0.05 * move).astype(np.float32)
    return FactorizationMachine({int(t): i for i, t in enumerate(terms[chosen])}, float(params[0][0]), params[1], params[2])


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> FactorizationMachine:
    """Fit on at most ``sample_rows`` labelled whole texts that are not held out."""

    @F.pandas_udf("binary")
    def packed_terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: text_terms(t).astype("<u4").tobytes())

    sample = sample_texts(docs, labelled_sample(labels, "toxic", sample_rows))
    rows = sample.select(packed_terms("text").alias("terms"), "y").collect()
    rows.sort(key=lambda r: (bytes(r.terms), r.y))
    return fit_terms([np.frombuffer(r.terms, "<u4") for r in rows], np.array([r.y for r in rows]))


def toxicity_of(model: FactorizationMachine):
    """A column function of a text column: the probability that a whole text is toxic; null texts count as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return score


def drop_toxic(docs: DataFrame, model: FactorizationMachine, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``least``, unchanged."""
    return docs.where(toxicity_of(model)("text") < least)
