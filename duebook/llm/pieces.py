"""Subword encoding with a SentencePiece BPE model, and decoding, without running merges over whole texts.

BPE joins the best pair first, but its result can be found from left to
right: it is the only cut of the text into vocabulary pieces in which every
two neighbours, taken alone and merged again, come out as the same two. An
Aho-Corasick automaton gives the pieces that start at each position; the
longest is tried first, neighbours are checked by merging them again, and a
bit field marks positions from which no valid cut continues.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
REMEMBERED = 250_000
"""Parts that a worker keeps, and half the words; they are learned again when forgotten."""
PAIRS_REMEMBERED = 500_000
"""Pairs of pieces that a worker keeps. They are fewer than the words: forgetting them costs the most."""
ROWS_AT_ONCE = 500
"""Rows whose ids and decoded texts a worker holds before it hands them back."""
_NORMAL, _UNKNOWN, _BYTE = 1, 2, 6


class PieceTokenizer:
    """Exact encoder and decoder for a BPE model with byte fallback and no text normalisation."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("only BPE models without text normalisation are supported")
        if any(p.type not in (_NORMAL, _UNKNOWN, 3, _BYTE) for p in proto.pieces):
            raise ValueError("models with user-defined or unused pieces are not supported")
        self._prefix = SPACE if rules.add_dummy_prefix else ""
        self._ids = {p.piece: i.to_bytes(4, "little") for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        self._score = {p.piece: p.score for p in proto.pieces if p.type == _NORMAL}
        spelled = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self._bytes = {value: i.to_bytes(4, "little") for value, i in spelled.items()}
        self._unknown = next((i for i, p in enumerate(proto.pieces) if p.type == _UNKNOWN), 0)
        self._text = [b"" if p.type == 3 else p.piece.replace(SPACE, " ").encode() for p in proto.pieces]
        self._text[self._unknown] = " ⁇ ".encode()
        for value, i in spelled.items():
            self._text[i] = bytes([value])
        self._automaton = ahocorasick.Automaton()
        for piece in self._ids:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        #: The next shorter piece that a longer one starts with; its first character if there is none.
        self._shorter = {
            p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self._ids), p[0]) for p in self._ids if len(p) > 1
        }
        #: Neighbouring characters within pieces. No merge crosses a place whose two neighbours are not among them.
        self._joined = {pair for p in self._ids for pair in zip(p, p[1:], strict=False)}
        self._by_word = not any(b == SPACE != a for a, b in self._joined)
        self._fits: dict[tuple[str, str], bool] = {}
        #: By a piece and the longest one that starts behind it: the longest that may follow it, empty if none may.
        self._next: dict[str, dict[str, str]] = {}
        self._pairs = 0
        self._parts: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}
        self._older_words: dict[str, bytes] = {}
        self._longest_piece = max(map(len, self._ids), default=1)

    def _merge(self, text: str) -> list[str]:
        """Plain BPE: join the best-scored neighbours, the leftmost first, until none is a piece."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self._score.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _compatible(self, left: str, right: str) -> bool:
        """Whether two pieces stay as they are when merged again side by side; ``left`` is empty at the start."""
        fit = self._fits.get((left, right))
        if fit is None:
            if len(self._fits) >= PAIRS_REMEMBERED:
                self._fits.clear()
            fit = self._fits[left, right] = self._merge(left + right) == [p for p in (left, right) if p]
        return fit

    def _following(self, left: str, piece: str) -> str:
        """The longest piece that may follow ``left``: ``piece`` or one that it starts with; empty if there is none."""
        longest = piece
        while piece and not self._compatible(left, piece):
            piece = self._shorter.get(piece, "")
        if self._pairs >= PAIRS_REMEMBERED:
            self._next.clear()
            self._pairs = 0
        self._pairs += 1
        self._next.setdefault(left, {})[longest] = piece
        return piece

    def _longest(self, text: str, at: int) -> str:
        """The longest piece that starts at a position, or the character there if none does."""
        near = text[at : at + self._longest_piece]
        last, piece = next(self._automaton.iter_long(near), (0, ""))
        return piece if last + 1 == len(piece) else near[:1]

    def _cut(self, text: str) -> list[str]:
        """The pieces of ``text``; a character outside the vocabulary is a piece of its own."""
        known, shorter, nothing = self._next, self._shorter, {}
        failed, at, pieces, before = 0, 0, [], ""
        piece = self._longest(text, 0)
        while True:
            after = known.get(before, nothing)
            while piece:
                fit = after.get(piece)
                piece = self._following(before, piece) if fit is None else fit
                if not (failed and piece and failed >> at + len(piece) & 1):
                    break
                piece = shorter.get(piece)
            if piece:
                pieces.append(piece)
                at, before = at + len(piece), piece
                if at == len(text):
                    return pieces
                piece = self._longest(text, at)
            else:
                failed |= 1 << at
                tried = pieces.pop()
                at, before = at - len(tried), pieces[-1] if pieces else ""
                piece = shorter.get(tried)

    def _spelled(self, character: str) -> bytes:
        """Ids of a character outside the vocabulary: its bytes, or the unknown piece."""
        if not self._bytes:
            return self._unknown.to_bytes(4, "little")
        return b"".join(map(self._bytes.__getitem__, character.encode("utf-8", "replace")))

    def _encode_part(self, part: str) -> bytes:
        return b"".join([self._ids.get(piece) or self._spelled(piece) for piece in self._cut(part)])

    def _part(self, part: str) -> bytes:
        found = self._parts[part] = self._encode_part(part)
        return found

    def _word(self, word: str) -> bytes:
        """Packed ids of a new word; parts between which no merge can happen are cut one by one and remembered."""
        if len(word) <= self._longest_piece and self._joined.issuperset(zip(word, word[1:], strict=False)):
            return self._encode_part(word)
        gaps = [i for i, pair in enumerate(zip(word, word[1:], strict=False), 1) if pair not in self._joined]
        parts = [word[a:b] for a, b in zip([0, *gaps], [*gaps, len(word)], strict=True)]
        return b"".join([self._parts.get(part) or self._part(part) for part in parts])

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text, without begin or end ids; null and empty texts have none."""
        if not text:
            return np.zeros(0, dtype="<i4")
        text = self._prefix + text.replace(" ", SPACE)
        if len(self._parts) >= REMEMBERED:
            self._parts.clear()
        if not self._by_word:
            return np.frombuffer(self._word(text), dtype="<i4")
        # Every word but a first one without a space begins with one; it is left out of the remembered words.
        head, *words = text.split(SPACE)
        if "" in words:
            words = self._with_runs(words)
        if len(self._words) >= REMEMBERED:
            # Words in use move on to the new half; the others are forgotten with the old one.
            self._words, self._older_words = {}, self._words
        known, older = self._words, self._older_words
        for word in set(words).difference(known):
            known[word] = older.get(word) or self._word(SPACE + word)
        return np.frombuffer((self._word(head) if head else b"") + b"".join(map(known.__getitem__, words)), dtype="<i4")

    @staticmethod
    def _with_runs(words: list[str]) -> list[str]:
        """Words with further spaces before them put back in front, where a text has several in a row."""
        joined, run = [], 0
        for word in words:
            if word:
                joined.append(SPACE * run + word)
                run = 0
            else:
                run += 1
        return joined + [SPACE * (run - 1)] if run else joined

    def decode(self, ids) -> str:
        """The text of a sequence of ids; the space that encoding put before the text is taken off again."""
        text = b"".join(map(self._text.__getitem__, np.asarray(ids, dtype=int).tolist())).decode("utf-8", "replace")
        return text[1:] if self._prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def load_pieces(model: bytes) -> PieceTokenizer:
    """The tokenizer of a model file's content, kept for later tasks of the same worker."""
    return PieceTokenizer(model)


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``ids``, the piece ids of each whole text; null texts count as empty."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = load_pieces(model)
        for texts in batches:
            yield pd.Series([tokenizer.encode(t) for t in texts], dtype=object)

    return docs.withColumn("ids", encode("text"))


def decode_ids(tokens: DataFrame, model: bytes) -> DataFrame:
    """``tokens`` with ``decoded``, the text that its column ``ids`` stands for."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = load_pieces(model)
        for rows in batches:
            yield pd.Series([tokenizer.decode(ids) for ids in rows], dtype=object)

    return tokens.withColumn("decoded", decode("ids"))


def round_trips(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``pieces``: each text's ``ids`` and the text they decode to, in one pass with one tokenizer."""

    @F.pandas_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = load_pieces(model)
        for texts in batches:
            for start in range(0, len(texts), ROWS_AT_ONCE):
                ids = [tokenizer.encode(t) for t in texts.iloc[start : start + ROWS_AT_ONCE]]
                yield pd.DataFrame({"ids": ids, "decoded": [tokenizer.decode(i) for i in ids]})

    return docs.withColumn("pieces", both("text"))
