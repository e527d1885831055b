"""Subword pieces against the sentencepiece library, and packing against tokenizers and brute force."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm import packing, pieces
from duebook.llm.common import written
from duebook.llm.queries import tokenizer_content, tokenizer_file

TEXTS = [
    None, "", " ", "  a  b ", "\n\n a\n  b \n", "x\x00y", "a▁b▁", "日本語 テキスト　x", "don't  we'll\t\tgo \r\n 12345!!", "<s> <0x41> </s>",
    "aaaaaaaaaaaaaaaaaaaaaa", "👩‍👩‍👧 ok", "<|endoftext|> is text here", "word " * 3000,
]


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" ▁\n\tabcdeinorst,.'éß"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_pieces_equal_the_library(library, text):
    tokenizer = pieces.load_pieces(tokenizer_content("piece_bpe_32k.model"))
    ids = library.encode(text)
    assert tokenizer.encode(text).tolist() == ids
    assert tokenizer.decode(ids) == library.decode(ids)


def test_piece_columns(spark, library):
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, decoded string")
    model = tokenizer_content("piece_bpe_32k.model")
    rows = pieces.decode_ids(pieces.encode_texts(docs, model), model).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert r["ids"] == library.encode(r["text"] or "") and r["decoded"] == library.decode(r["ids"])
    assert pieces.encode_texts(docs.limit(0), model).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 12), st.integers(1, 3), min_size=1, max_size=5), st.integers(12, 20))
def test_closest_fill_is_the_best_of_all(lengths, capacity):
    fill = packing.closest_fill(lengths, capacity)
    assert all(1 <= k <= lengths[n] for n, k in fill.items()) and max(lengths) in fill
    sums = [sum(n * k for n, k in zip(lengths, ks, strict=True)) for ks in product(*(range(int(n == max(lengths)), c + 1) for n, c in lengths.items()))]
    assert sum(n * k for n, k in fill.items()) == max(s for s in sums if s <= capacity)


def test_packed_ids_are_each_documents_own(spark):
    from tokenizers import Tokenizer

    docs = spark.createDataFrame([(i % 11, t, 5) for i, t in enumerate(TEXTS * 3)] + [(None, "no id", 5)], "doc_id long, text string, length int")
    window = 64
    cut = written(packing.cut_documents(docs.repartition(3), tokenizer_content("byte_bpe_50k.tiktoken"), window), "packing")
    packed = packing.pack_pieces(cut, window).collect()
    assert len(packed) == cut.count()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in packed:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= window
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        documents[r["doc_id"], r["doc_tokens"]].append((r["start"], ids))
    assert set(sequences) == set(range(len(sequences)))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= window
    assert sum(r["length"] for r in packed) / len(sequences) / window > 0.97
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    want = defaultdict(list)
    for i, t in [(i % 11, t) for i, t in enumerate(TEXTS * 3)] + [(None, "no id")]:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        want[i, len(ids)] += [(start, ids[start : start + window]) for start in range(0, len(ids), window)]
    assert {key: sorted(own) for key, own in documents.items()} == {key: sorted(own) for key, own in want.items()}


@pytest.mark.parametrize("special", [{}, {"<|endoftext|>": 50256}])
def test_byte_ids_equal_the_library(special):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = not special
    own = packing.ByteTokenizer(tokenizer_content("byte_bpe_50k.tiktoken"), special)
    gaps = [a + gap + b for gap in (" " * 30_000, "\n" * 10_001, " \n\u2003" * 8000) for a in ("", "word") for b in ("", "word", "\x1c", "<|endoftext|>")]
    for text in [*TEXTS, *gaps, "x<|endoftext|>y <|endoftext|>"]:
        assert own.encode(text) == library.encode(text or "", add_special_tokens=False).ids


def test_a_million_spaces_can_be_packed():
    own = packing.ByteTokenizer(tokenizer_content("byte_bpe_50k.tiktoken"))
    ids = own.encode("a" + " " * 1_000_000 + "b")
    assert own._encoding.decode(ids) == "a" + " " * 1_000_000 + "b"


def test_nothing_to_pack(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    cut = written(packing.cut_documents(docs, tokenizer_content("byte_bpe_50k.tiktoken")), "packing")
    assert packing.pack_pieces(cut).count() == 0


def test_round_trips_equal_the_two_steps(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    model = tokenizer_content("piece_bpe_32k.model")
    steps = pieces.decode_ids(pieces.encode_texts(docs, model), model).select("doc_id", "ids", "decoded")
    assert pieces.round_trips(docs, model).select("doc_id", "pieces.*").exceptAll(steps).count() == 0
