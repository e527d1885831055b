"""Secret ledger, page text and the whole pipeline."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from duebook.llm import page_text, secret_ledger

# All credentials below are made up for the test.
SECRETS = {
    'Password: "abcdefgh1" and é token=abc': [("assign", 0, 20)],
    "api_key='" + "0a" * 20 + "'": [("assign", 0, 49), ("hex", 9, 49)],
    "AKIA" + "B" * 12 + " AKIAB " + "f" * 31: [("access", 0, 16)],
    "ſecret=abcdefghij": [],
}


def test_secret_spans():
    for text, spans in SECRETS.items():
        assert secret_ledger.find_secrets(text) == spans
    assert secret_ledger.find_secrets(None) == []


def test_only_unseen_contents_are_scanned_and_all_paths_get_findings(spark):
    texts = [*SECRETS, None, "", "plain", next(iter(SECRETS)), "plain"]
    docs = spark.createDataFrame([(i, t, "b", "s") for i, t in enumerate(texts)], "doc_id long, text string, blob string, secrets string")
    ledger = secret_ledger.update_ledger(docs)
    assert ledger.count() == len(SECRETS) + 2
    more = docs.unionByName(docs.limit(1).withColumn("text", F.lit("a new version")))
    assert secret_ledger.scan_unseen(more, ledger).count() == 1
    assert secret_ledger.scan_unseen(docs, ledger.withColumn("rule_version", F.lit(0))).count() == ledger.count()
    found = secret_ledger.secrets_by_document(docs, secret_ledger.update_ledger(more, ledger)).collect()
    for r in found:
        assert [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] == SECRETS.get(r["text"], [])
    hidden = secret_ledger.redact(docs, ledger)
    assert hidden.columns == docs.columns
    rows = {r["doc_id"]: r for r in hidden.collect()}
    assert rows[0]["text"] == '[secret]" and é token=abc' and rows[1]["text"] == "[secret]'" and rows[0]["blob"] == "b"
    assert rows[4]["text"] is None and rows[6]["text"] == "plain" and len(rows) == len(texts)


PAGE = """<!DOCTYPE html><html><head><title>No</title><script>var a="</p>";</script></head><body>
<header><a href=/>Site</a></header><nav><ul><li><a href=/a>News</a><li><a href=/b>Sport</a></ul></nav>
<div class="cookie-notice">We use cookies on this site.</div><!-- <p>no</p> -->
<article><header><h1>A  title &amp; more</h1></header><p>First <b>bold<br>line</b>&nbsp;here, 3 < 4.<p>Short.
<div class="related"><a href=x>Read on</a></div><p>Last one<section id="comments"><p>Reader says hello.</p></section></article>
<aside>Aside text</aside><form><label>Name</label></form><footer>&copy; Someone</footer></body></html>"""


def test_main_text_of_an_article():
    assert page_text.main_text(PAGE) == "A title & more\n\nFirst bold line here, 3 < 4.\n\nShort.\n\nLast one"


def test_main_text_without_an_article_element():
    long = "This paragraph has quite a few words, so that it reads like the text of a page and not like a label."
    page = f"<div id=top-menu><a href=/>Home</a><a href=/x>More</a></div><div><p>{long}</p><p>{long}</p></div><div><a href=/>Up</a></div>"
    assert page_text.main_text(page) == f"{long}\n\n{long}"


STORY = "This paragraph has quite a few words, so that it reads like the text of a page and not like a label."
MENU = "<nav><a href=/>Home</a> <a href=/x>More</a></nav>"


@pytest.mark.parametrize(
    "page",
    [
        "<form id=form1>{menu}<article>{story}</article></form>",
        "<form id=form1>{menu}<div>{story}</div></form>",
        "{menu}<div class='content has-sidebar'><article>{story}</article></div>",
        "{menu}<article class='post category-social'>{story}</article><article class='post'>{story}</article>",
        "{menu}<div class=widget><article>{story}</article></div><div id=comments><article>Nice.</article>" + f"<p>{STORY}</p>" * 9 + "</div>",
        "{menu}<div class=sidebar><main>{story}</main></div><div>Some other words stand here.</div>",
        "{menu}<div>{story}</div><article class=card><a href=/y>Another story</a></article>",
        "{menu}<article>{story}</article><aside>" + f"<p>{STORY}</p>" * 9 + "</aside>",
        "{menu}<div>{story}</div><div class=site-footer>" + f"<p>{STORY}</p>" * 9 + "</div>",
    ],
)
def test_names_around_the_main_text_do_not_hide_it(page):
    found = page_text.main_text(page.format(menu=MENU, story=f"<p>{STORY}</p><p>{STORY}</p>"))
    assert found == "\n\n".join([STORY] * 2 * page.count("{story}"))


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>No</title><meta charset=utf-8><style>p{{}}</style><body><article>{story}</article>",
        "<head><title>No</title><article>{story}</article>",
        "<article><svg width='1' />{story}<svg><title>No</title><text>No</text></svg><math/></article>",
        "<article><svg><path d=x>{story}<svg><text>No</text></svg></article>",
        "<article><noscript><div>No</div></div></article></noscript><video src=x>{story}</article><script>No",
        "<article><iframe src=x>{story}<canvas><p>No</p></canvas></article>",
    ],
)
def test_unclosed_and_self_closed_elements_do_not_cut_the_page(page):
    assert page_text.main_text(page.format(story=f"<p>{STORY}</p><p>{STORY}</p>")) == f"{STORY}\n\n{STORY}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("{menu}<article><h1><a href=/y>Rain is on its way</a></h1><p>{story}</p></article>", "Rain is on its way\n\n{story}"),
        (
            "{menu}<article><p>{story}</p><h2>References</h2><ol><li><a href=/1>Smith, Rain over northern towns, 2019</a></li>"
            "<li><a href=/2>Jones and Hill, How clouds are made</a></li></ol></article>",
            "{story}\n\nReferences\n\nSmith, Rain over northern towns, 2019\n\nJones and Hill, How clouds are made",
        ),
        (
            "{menu}<div><h1>Rain comes</h1><p>{story}</p><p>He agreed.</p><p>So did she.</p><p>{story}</p><p>It rained.</p></div><div>(c) 2020</div>",
            "Rain comes\n\n{story}\n\nHe agreed.\n\nSo did she.\n\n{story}\n\nIt rained.",
        ),
        ("<article><p>{story}</p><div class=adbox>{story}</div><div class='ad-300x250'><p>{story}</p></div></article>", "{story}"),
        ("<div><p>{story}</p></div><div id=disqus_thread>" + "<p>{story}</p>" * 5 + "</div>", "{story}"),
        ("<article><p>{story}</p><ul><li><a href=/1>Rain</a><li><a href=/2>Weather</a></ul></article>", "{story}"),
    ],
)
def test_blocks_of_the_main_text_and_others(page, text):
    assert page_text.main_text(page.format(menu=MENU, story=STORY)) == text.format(story=STORY)


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, "t"), (2, "", "t"), (3, "<article><p>cut off in a ta<b", "t"), (4, "<p>x" * 50_000, "t")], "page_id long, html string, text string")
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(pages).collect()}
    assert found[1] == found[2] == "" and found[3] == "cut off in a ta" and len(found) == 4
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_pipeline_stages_on_real_documents(spark, sf_small):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf_small)
        assert after.columns == docs.columns and after.count() <= before
    assert corpus_pipeline.run(spark, sf_small).count() > 0
    odd = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd, sf_small).count() == 0
