"""Document quality by attention over passages, learned from document labels alone.

A text is cut into passages of consecutive words, each encoded by its mix of
character kinds and its repetition. Gated attention weighs the passages; the
document's score comes from the weighted mean of their encodings. One junk
passage among clean ones can thus decide, though no passage was ever labelled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.common import labelled_sample, sample_texts

PASSAGE_WORDS = 50
#: Character kinds: each printable ASCII character that is neither letter nor digit, then lower-case letters,
#: other letters, digits, white space, the rest.
_MARKS = [chr(c) for c in range(33, 127) if not chr(c).isalnum()]
_LOWER, _UPPER, _DIGIT, _SPACE, _REST = range(len(_MARKS), len(_MARKS) + 5)
KINDS = _REST + 1
WIDTH = KINDS + 5


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Per code point, the number of its character kind."""

    def kind(c: str) -> int:
        if c.islower():
            return _LOWER
        if c.isalpha():
            return _UPPER
        if c.isdigit():
            return _DIGIT
        return _SPACE if c.isspace() else _REST

    table = np.fromiter((kind(chr(c)) for c in range(0x110000)), dtype=np.uint8, count=0x110000)
    table[[ord(c) for c in _MARKS]] = np.arange(len(_MARKS))
    return table


def encode_passages(text: str | None) -> np.ndarray:
    """One row per passage of ``PASSAGE_WORDS`` words of a whole text; an empty text is one row of zeros.

    Columns: the square root of each character kind's share, then the share
    of distinct words, of words equal to the one before, the mean word length
    (scaled), the share of words made of letters and digits only, and a constant.
    """
    words = (text or "").split()
    rows = []
    for start in range(0, len(words), PASSAGE_WORDS):
        own = words[start : start + PASSAGE_WORDS]
        codes = np.frombuffer(" ".join(own).encode("utf-32-le", "replace"), dtype="<u4")
        row = np.empty(WIDTH, dtype=np.float32)
        row[:KINDS] = np.sqrt(np.bincount(_kinds()[codes], minlength=KINDS) / len(codes))
        n = len(own)
        repeated = sum(map(str.__eq__, own, own[1:]))
        row[KINDS:] = (len(set(own)) / n, repeated / n, len(codes) / n / 10, sum(map(str.isalnum, own)) / n, 1)
        rows.append(row)
    return np.array(rows) if rows else np.zeros((1, WIDTH), dtype=np.float32)


@dataclass(frozen=True)
class AttentionModel:
    """Encoder, gated attention and output weights; see ``_forward``."""

    params: tuple[np.ndarray, ...]

    def score(self, passages: np.ndarray) -> float:
        """Probability of label 1 for one document's passages."""
        return float(_forward(self.params, passages, np.zeros(1, dtype=int), np.zeros(len(passages), dtype=int))[0][0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _forward(params, x, starts, owner):
    """Scores of documents whose passages lie together in ``x``, and the values that the gradient needs."""
    encode, gate_v, gate_u, attend, out, bias = params
    h = np.tanh(x @ encode)
    t, s = np.tanh(h @ gate_v), _sigmoid(h @ gate_u)
    e = (t * s) @ attend
    e = np.exp(e - np.maximum.reduceat(e, starts)[owner])
    a = e / np.add.reduceat(e, starts)[owner]
    z = np.add.reduceat(h * a[:, None], starts)
    return _sigmoid(z @ out + bias[0]), (h, t, s, a, z)


def fit_passages(bags: list[np.ndarray], y: np.ndarray, hidden: int = 16, steps: int = 300, decay: float = 1e-5) -> AttentionModel:
    """Fit on documents' passages and 0/1 labels, by full-batch Adam from a fixed seed.

    With no labels, or one class only, the model answers the smoothed base rate.
    """
    y = np.asarray(y, dtype=np.float32)
    n, positive = len(y), float(y.sum())
    rng = np.random.default_rng(11)
    shapes = [(WIDTH, hidden), (hidden, hidden), (hidden, hidden), (hidden,), (hidden,)]
    params = [rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32) for shape in shapes]
    params.append(np.array([np.log((positive + 0.5) / (n - positive + 0.5))], dtype=np.float32))
    if not 0 < positive < n:
        params[4][:] = 0
        return AttentionModel(tuple(params))
    x = np.concatenate(bags).astype(np.float32)
    sizes = np.array([len(b) for b in bags])
    starts, owner = np.concatenate([[0], np.cumsum(sizes)[:-1]]), np.repeat(np.arange(n), sizes)
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        encode, gate_v, gate_u, attend, out, _ = params
        p, (h, t, s, a, z) = _forward(params, x, starts, owner)
        error = (p - y) / n
        dz = error[:, None] * out
        da = (h * dz[owner]).sum(1)
        de = a * (da - np.add.reduceat(a * da, starts)[owner])
        dt, ds = de[:, None] * attend * s * (1 - t * t), de[:, None] * attend * t * s * (1 - s)
        dh = a[:, None] * dz[owner] + dt @ gate_v.T + ds @ gate_u.T
        grads = [x.T @ (dh * (1 - h * h)), h.T @ dt, h.T @ ds, (t * s).T @ de, z.T @ error, np.array([error.sum()])]
        for i, g in enumerate(grads):
            g = g + decay * params[i]
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            move = (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
            params[i] = (params[i] - 0.02 * move).astype(np.float32)
    return AttentionModel(tuple(params))


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000) -> AttentionModel:
    """Fit on at most ``sample_rows`` labelled whole texts that are not held out."""

    @F.pandas_udf("binary")
    def packed_passages(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: encode_passages(t).astype("<f2").tobytes())

    sample = sample_texts(docs, labelled_sample(labels, "quality", sample_rows))
    rows = sample.select(packed_passages("text").alias("passages"), "y").collect()
    rows.sort(key=lambda r: (bytes(r.passages), r.y))
    return fit_passages([np.frombuffer(r.passages, "<f2").reshape(-1, WIDTH) for r in rows], np.array([r.y for r in rows]))


def quality_of(model: AttentionModel):
    """A column function of a text column: the probability that a whole text is good; null texts count as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(encode_passages(t)) for t in texts], dtype="float64")

    return score


def keep_good(docs: DataFrame, model: AttentionModel, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, unchanged."""
    return docs.where(quality_of(model)("text") >= least)
