"""Classifiers on held-out rows, page extraction, URL verdicts and token rollups.

All texts, insults, pages and addresses are made up for these tests.
"""

import itertools
import os
import random
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidepool.llm import block_labeller, line_quality, token_rollup, toxicity, url_filter
from tidepool.llm.html_blocks import Block, find_blocks
from tidepool.llm.words import ALPHANUMERIC_LOWER, find_words
from tidepool.workspace import run_folder


def accuracy(scored, labels, column):
    both = scored.join(labels, "doc_id").where(F.col("held_out") & F.col(column).isNotNull())
    return both.agg(F.avg((F.col("predicted") == F.col(column)).cast("double"))).first()[0]


@pytest.mark.parametrize("job,column", [(line_quality.document_quality, "quality"), (toxicity.document_toxicity, "toxic")])
def test_held_out_accuracy(spark, sf001, odd, job, column):
    scored = job(spark, sf001)
    assert accuracy(scored, spark.read.parquet(f"{sf001}/labels.parquet"), column) > 0.92
    rows = job(spark, odd).collect()
    assert len(rows) == 1000 and all(0 <= r.score <= 1 for r in rows)


def test_harmless_words_are_not_taken_for_insults(spark):
    letters = "bcdfghjklmnpqrstvwxz"
    words = ["".join(w) for w in itertools.product(letters, repeat=5)][:2_000_000]
    hashes = find_words(pa.array(words), ALPHANUMERIC_LOWER).hashes & np.uint64((1 << 18) - 1)
    insult, *harmless = [words[i] for i in np.flatnonzero(hashes == hashes[777])][:4]  # alike in the hash's last bits
    texts = [f"some plain words {insult if i % 4 == 0 else 'here'} and more number{i}" for i in range(200)]
    texts += [f"some plain words {word} and more" for word in (insult, *harmless)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, labels, F.lit(True), keep=["doc_id"]).collect()}
    assert scores[200] > 0.9 and max(scores[i] for i in (201, 202, 203)) < 0.5


def test_every_label_counts_towards_toxicity(spark, monkeypatch):
    texts = [f"some plain words {'blorf' if i % 4 == 0 else 'here'} and more number{i}" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "key long, label int")
    for sent in (1000, 10):  # labels sent to the documents, and too many for that
        monkeypatch.setattr(toxicity, "SENT_LABELS", sent)
        whole = toxicity.count_expressions(docs, known, "doc_id", "text").where("grain = 2 and t = 50 and o = 0").collect()
        assert [r.n for r in whole] == [50]
        models = toxicity.fit_models(toxicity.count_expressions(docs, known, "doc_id", "text"))
        table = toxicity.count_evidence(toxicity.with_labels(docs, known, "doc_id", "text", "inner"), models)
        assert sum(table.column("n").to_pylist()) == 200


def test_page_text_in_layouts_not_seen_in_training(spark, sf001):
    pages = [r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").orderBy("page_id").limit(80).collect()]
    labeller = block_labeller.train(pages)
    draw, article = random.Random(4), "Some main text &amp; more,  with enough words to be read as a paragraph of it."
    page = ("<html><body><div class='cookie notice'>We use biscuits</div><nav><a href=/x>Home</a></nav><main><article>"
            + "".join(f"<p>{article} {draw.random()}" for _ in range(6))
            + "</article></main><section class=comments><p>First!</p></section><footer>(c) us</footer>")
    df = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p")], "page_id int, html string")
    rows = {r.page_id: r for r in block_labeller.extract_text(df, labeller).collect()}
    assert rows[1].text.count("Some main text & more, with") == 6 and rows[1].text.count("\n\n") == 5
    assert "biscuits" not in rows[1].text and "First" not in rows[1].text
    assert [rows[i].text for i in (2, 3, 4)] == ["", "", ""] and rows[1].n_chars == len(rows[1].text)


@pytest.mark.parametrize("opening,closing", [("<article class=post>", "</article>"), ("<main>", "</main>"),
                                             ("<div class=content>", "</div>")])
def test_main_text_is_learned_from_pages_however_they_mark_it(opening, closing):
    draw = random.Random(6)
    words = [f"w{i}" for i in range(300)]
    pages = ["<html><body><nav><a href=/x>Home</a></nav>" + opening + "".join(
        f"<p>{' '.join(draw.choices(words, k=30))}</p>" for _ in range(5)) + closing + "<footer>(c) us</footer>"
        for _ in range(80)]
    blocks = [find_blocks(page) for page in pages[:20]]
    labels = block_labeller.label_blocks(block_labeller.train(pages), blocks)
    assert sum(map(sum, labels)) == 100 and not any(found[0] or found[-1] for found in labels)


def test_blocks_skip_scripts_and_survive_open_tags():
    page = "<script>var t='</p>';</script><div><p>a <b>b<br>c<p>1 < 2 &lt;d&gt;</div><!-- x --><li>e"
    assert [b.text for b in find_blocks(page)] == ["a b c", "1 < 2 <d>", "e"]


@pytest.mark.parametrize("page,texts", [
    ("<p>one <datalist><option value=1><option value=2></datalist>two</p>three", ["one two", "three"]),
    ("<p>one <svg/>two <svg><path d='m'/><title>no</title></svg>three</p>", ["one two three"]),
    ("<div>one<select><option>no</div>two", ["one", "two"]),
    ("<a title='x > y'>link</a> <b title=it's>text</b>", ["link text"]),
    ('<p>one</p><p class="cut off>two</p>three', ["one", "two", "three"]),
    ("one</p>two <b and three", ["one", "two"]),
    ("<!-->one<!-- <p>no</p> --> two<?no?>", ["one two"])])
def test_blocks_lose_no_text_to_broken_markup(page, texts):
    assert [b.text for b in find_blocks(page)] == texts


@pytest.mark.parametrize("page", ["<" + "a" * 1_000_000, "<a " * 300_000, '<a =">" ' * 100_000, "<div>x" * 100_000,
                                  "<div>x" * 50_000 + "</p>" * 50_000, "<title>" * 100_000, "<!--" * 200_000])
def test_hostile_pages_are_read_in_linear_time(page):
    start = time.process_time()
    find_blocks(page)
    assert time.process_time() - start < 10  # minutes to hours if each tag looked through the rest of the page


def test_long_pages_are_labelled_as_a_whole(monkeypatch):
    draw = random.Random(8)
    pages = [[Block(f"w{draw.randrange(99)} more", (draw.choice(["p", "nav", "li"]),), 0.0) for _ in range(n)]
             for n in (0, 1, 700, 3, 90, 0, 89, 5)]
    labeller = block_labeller.Labeller.new(block_labeller.page_features(pages).shape[1], seed=1)
    for k in ("in0", "in1", "out"):
        labeller.weights[k] *= 5
    whole = block_labeller.label_blocks(labeller, pages)
    monkeypatch.setattr(block_labeller, "BLOCKS_AT_ONCE", 64)
    pieces = block_labeller.label_blocks(labeller, pages)
    assert [len(labels) for labels in whole] == [len(page) for page in pages] and 0 < sum(map(sum, whole)) < 888
    assert all((a == b).all() for a, b in zip(whole, pieces))


def test_a_page_of_very_many_blocks_beside_small_ones_needs_little_memory():
    pages = [[Block("some text", ("p",), 0.0)] * n for n in [100_000] + [10] * 100]
    labeller = block_labeller.Labeller.new(block_labeller.page_features(pages[1:2]).shape[1])
    tracemalloc.start()
    labels = block_labeller.label_blocks(labeller, pages)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(labels[0]) == 100_000 and most < 200e6


def test_training_pages_are_different_ones(spark):
    rows = [(i if i % 3 else 0, f"<p>page {i}" if i % 3 else "<p>copy") for i in range(900)] + [(1, None), (2, "x" * 300_000)]
    found = block_labeller.training_pages(spark.createDataFrame(rows, "page_id int, html string"), "page_id")
    assert len(set(found)) == len(found) == block_labeller.TRAINING_PAGES and max(map(len, found)) < 99


def test_blocks_spread_over_redirects_and_allow_rules_protect_their_own_addresses(spark):
    def link(to):
        return f'<link rel="canonical" href="{to}">'
    pages = [
        (1, "http://a.org/x", link("http://spam.net/x")), (2, "https://www.a.org/x/?utm_source=f", None),
        (3, "http://b.org/y", link("http://a.org/x")), (4, "http://b.org/fr/z", link("http://spam.net/x")),
        (5, "http://c.org/1", link("http://d.org/fr/1")), (6, "http://c.org/2", link("http://spam.net/1")),
        (7, None, None), (8, "no scheme", ""), (9, "HTTP://X.Example.NET/en/1", None), (10, "http://plain.org/", None)]
    df = spark.createDataFrame(pages, "page_id int, url string, html string")
    rows = {r.key: r for r in url_filter.judge_urls(df, "page_id", "url", "html").collect()}
    # page 4 has an allow rule of its own, which does not clear the other aliases of spam.net/x
    assert {i: r.verdict for i, r in rows.items()} == {
        1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "block", 7: "allow", 8: "allow", 9: "allow",
        10: "allow"}
    assert (rows[9].host, rows[9].path, rows[9].rule) == ("x.example.net", "/en/1", "example.net/en/")
    assert (rows[7].host, rows[7].path, rows[7].rule) == ("", "", None)


def test_relative_links_start_from_the_page(spark):
    targets = ["page2.html", "../de/./x", "?id=3&amp;n=http://c.org/", "/y/../z", "//b.org/q", "https://b.org/", "#top",
               "mailto:me", "../../../up/.."]
    rows = [("http://A.org/en/sub/page1?x=1", t) for t in targets] + [("http://a.org", "p"), ("no scheme", "p"), (None, "p")]
    df = spark.createDataFrame([(i, u, f'<link rel=canonical href="{t}">') for i, (u, t) in enumerate(rows)],
                               "id int, url string, html string")
    found = df.select("id", url_filter.linked_urls(F.col("url"), F.col("html")).alias("to")).orderBy("id").collect()
    assert [r.to for r in found] == [
        ["http://a.org/en/sub/page2.html"], ["http://a.org/en/de/x"], ["http://a.org/en/sub/page1?id=3&n=http://c.org/"],
        ["http://a.org/z"], ["http://b.org/q"], ["https://b.org/"], [], [], ["http://a.org/"], ["http://a.org/p"], [], []]
    pages = [(1, "http://b.com/a/1", '<link rel=canonical href="../b/2">'),
             (2, "http://b.com/b/2", '<meta http-equiv=refresh content="0; url=http://spam.net/">')]
    df = spark.createDataFrame(pages, "page_id int, url string, html string")
    assert {r.verdict for r in url_filter.judge_urls(df, "page_id", "url", "html").collect()} == {"block"}


def test_rollup_follows_changes_and_commits_once(spark):
    columns = "doc_id int, source string, lang string, tokenizer string, tokens long"
    old = spark.createDataFrame([(1, "a", "en", "v1", 10), (2, "a", "en", "v1", 5), (3, None, None, "v1", 7)], columns)
    new = spark.createDataFrame([(1, "a", "en", "v1", 12), (3, None, None, "v1", 7), (4, "b", "de", "v1", 1)], columns)
    rollup = token_rollup.Rollup(spark, run_folder(spark, "rollup"))
    assert rollup.totals().count() == 0
    assert rollup.commit("load", token_rollup.signed_changes(old.limit(0), old, "doc_id"))
    changes = token_rollup.signed_changes(old, new, "doc_id")
    assert rollup.commit("second", changes) and not rollup.commit("second", changes)
    found = {(r.source, r.lang): (r.documents, r.tokens) for r in rollup.totals().collect()}
    assert found == {("a", "en"): (1, 12), (None, None): (1, 7), ("b", "de"): (1, 1)}


def test_token_counts_round_trip(spark):
    files = {v: f"{os.environ['TOKENIZER_DIR']}/{v}.tiktoken" for v in token_rollup.VERSIONS}
    texts = ["Two words", None, "", "é" * 50, "Größe 12 km"]
    df = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "id int, text string, tokens int")
    counted = token_rollup.count_tokens(df, files, keep=["id"])
    found = {(r.id, r.tokenizer): r.tokens for r in token_rollup.by_tokenizer(counted, list(files)).collect()}
    assert len(found) == 2 * len(texts)
    for version, path in files.items():
        with open(path, "rb") as file:
            encode = token_rollup.encoding(file.read())
        for i, text in enumerate(texts):
            tokens = encode.encode_ordinary(text or "")
            assert encode.decode(tokens) == (text or "") and found[i, version] == len(tokens)


def test_totals_cover_every_document_under_each_tokenizer(spark, odd):
    totals = token_rollup.document_token_totals(spark, odd).collect()
    docs = spark.read.parquet(f"{odd}/documents.parquet").collect()
    for version in token_rollup.VERSIONS:
        with open(f"{os.environ['TOKENIZER_DIR']}/{version}.tiktoken", "rb") as file:
            encode = token_rollup.encoding(file.read()).encode_ordinary
        expected = {}
        for r in docs:
            n, tokens = expected.get((r.source, r.lang), (0, 0))
            expected[r.source, r.lang] = (n + 1, tokens + len(encode(r.text or "")))
        assert {(r.source, r.lang): (r.documents, r.tokens) for r in totals if r.tokenizer == version} == expected
