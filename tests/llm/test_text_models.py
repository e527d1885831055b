"""Language, toxicity and quality models on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from duebook.llm import language_id, quality, toxicity
from duebook.llm.common import held_out

WORDS = {
    "en": "the of and with from that this which have been not their would about there".split(),
    "de": "der die und nicht eine auch werden über durch nach schon können für zwischen dass".split(),
}
DOCS = "doc_id long, text string, lang string, score string, language string, held_out int"


def _sentences(language: str, count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS[language], k=12)) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents in two languages, odd rows, and columns whose names clash with results."""
    rows = [(i, t, lang, "x", "y", 7) for lang in WORDS for i, t in enumerate(_sentences(lang, 40, 1), 2000 * ord(lang[0]))]
    odd = [(1000, None, "en"), (1001, "", "de"), (1002, "12 !? 34", None), (None, "the of and with", None), (1003, "und nicht " * 60_000, None)]
    rows += [(i, t, lang, None, None, None) for i, t, lang in odd] + [rows[0]]
    return spark.createDataFrame(rows, DOCS)


def test_languages_and_odd_rows(docs):
    model = language_id.fit_language_model(docs, rows_per_language=30)
    found = language_id.identify_language(docs, model)
    assert found.count() == docs.count()
    rows = found.select("doc_id", "lang", "text", "language.*").collect()
    for r in rows:
        if r["text"] is None or not any(c.isalpha() for c in r["text"]):
            assert (r["lang_pred"], r["score"], r["rejected"]) == ("und", 0.0, True)
        else:
            assert r["lang_pred"] == (r["lang"] or ("de" if "und" in r["text"] else "en")) and 0 < r["score"] <= 1


def test_a_text_unlike_every_language_is_rejected():
    counts = np.array([language_id.gram_counts(t) for lang in WORDS for t in _sentences(lang, 40, 2)])
    model = language_id.fit_vectors([lang for lang in WORDS for _ in range(40)], counts)
    assert model.predict(["zzyx qqk wvvx " * 5])["rejected"][0]
    assert model.predict(_sentences("de", 20, 3))["rejected"].mean() < 0.5


def test_long_texts_are_counted_whole_across_chunks(monkeypatch):
    text = "der Hund läuft; the dog runs. " * 20
    whole = language_id.gram_counts(text)
    monkeypatch.setattr(language_id, "CHUNK", 7)
    assert (language_id.gram_counts(text) == whole).all()


def test_no_rows_to_learn_from(spark, docs):
    empty = docs.limit(0)
    model = language_id.fit_language_model(empty)
    assert {r[0] for r in language_id.identify_language(docs, model).select("language.lang_pred").collect()} == {"und"}
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for fit, scorer in ((toxicity.fit_toxicity_model, toxicity.toxicity_of), (quality.fit_quality_model, quality.quality_of)):
        scores = {r[0] for r in docs.select(scorer(fit(docs, labels))("text")).collect()}
        assert all(0 <= s <= 1 for s in scores)
        assert fit(empty, labels) is not None


def test_toxicity_learns_that_two_terms_weigh_more_together():
    """Neither made-up term marks a toxic text alone, so no sum of single weights separates these."""
    rng = random.Random(4)
    texts, y = [], []
    for i in range(600):
        marks = [("blorp", "gronk"), ("blorp",), ("gronk",), ()][i % 4]
        texts.append(" ".join([*rng.choices(WORDS["en"], k=8), *marks]))
        y.append(int(len(marks) == 2))
    model = toxicity.fit_terms([toxicity.text_terms(t) for t in texts[:400]], np.array(y[:400]))
    assert [int(model.score(t) >= 0.5) for t in texts[400:]] == y[400:]


def test_one_junk_passage_decides_without_passage_labels():
    clean = _sentences("en", 400, 5)
    rng, bags, y = random.Random(6), [], []
    for i in range(200):
        passages = [" ".join(rng.sample(clean, 5)) for _ in range(4)]
        if i % 2:
            passages[rng.randrange(4)] = "BUY!! NOW!! " * 30
        bags.append(quality.encode_passages(" ".join(passages)))
        y.append(1 - i % 2)
    model = quality.fit_passages(bags[:140], np.array(y[:140]))
    assert [int(model.score(b) >= 0.5) for b in bags[140:]] == y[140:]


def test_filters_keep_rows_as_they_are(spark, docs):
    labels = docs.where("doc_id is not null").select("doc_id", (F.col("lang") == "en").cast("int").alias("quality"))
    labels = labels.withColumn("toxic", 1 - F.col("quality"))
    good = quality.keep_good(docs, quality.fit_quality_model(docs, labels), least=0.0)
    clean = toxicity.drop_toxic(docs, toxicity.fit_toxicity_model(docs, labels), least=1.1)
    for kept in (good, clean):
        assert kept.columns == docs.columns and kept.exceptAll(docs).count() == docs.exceptAll(kept).count() == 0


def test_held_out_rows(spark):
    import zlib

    got = {r[0]: r[1] for r in spark.range(50).select("id", held_out("id")).collect()}
    assert got == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(50)}
