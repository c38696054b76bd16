"""Operators that read one text at a time. All texts here are made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopkeep.llm import page_text, personal_data, quality, token_counts, token_files, toxicity
from shopkeep.llm.tokenizer import PieceEncoder, default_folder, read_tokenizer

DOCS = "doc_id long, text string, words int"
ODD_TEXTS = [None, "", " ", "\n\n", "plain words, here.", "<|endoftext|> a\n\n  b<|endoftext|>  c  ", "\x1c. it's\t\tit 's",
             "é ̸a ½ x²", "日本語　テスト １２３", "a" * 5_000 + " b, " * 3, "one two " * 20_000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, 0) for i, t in enumerate(ODD_TEXTS)] + [(4, ODD_TEXTS[4], 0), (None, "no id", 0), (1 << 60, "large id", 0)]
    return spark.createDataFrame(rows, DOCS)


def library(name):
    return Tokenizer.from_file(os.path.join(default_folder(), name))


def test_token_files_return_every_document_unchanged(spark, odd_docs, tmp_path):
    path = os.path.join(default_folder(), "byte_bpe_50k.json")
    token_files.write_token_files(odd_docs, path, str(tmp_path / "corpus"))
    stored = token_files.read_token_files(spark, str(tmp_path / "corpus")).orderBy("start").collect()
    rows = sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    start = 0
    for row, found in zip(rows, stored, strict=True):
        ids = library("byte_bpe_50k.json").encode(row.text or "", add_special_tokens=False).ids + [0]
        assert (found.doc_id, found.start) == (row.doc_id, start)
        assert np.frombuffer(found.ids, "<u4").tolist() == ids
        start += len(ids)
    one = token_files.read_token_files(spark, str(tmp_path / "corpus"), doc_id=1 << 60).collect()
    assert [r.doc_id for r in one] == [1 << 60]


def test_token_counts_match_the_library_and_fill_the_cache_once(spark, odd_docs, tmp_path):
    path, cache = os.path.join(default_folder(), "word_bpe_49k.json"), str(tmp_path / "cache")
    for _ in range(2):
        found = token_counts.count_tokens(odd_docs, path, cache, limit=100).collect()
        expected = [(r.doc_id, len((r.text or "").encode()),
                     n := len(library("word_bpe_49k.json").encode(r.text or "", add_special_tokens=False).ids), n > 100)
                    for r in odd_docs.collect()]
        assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
        assert spark.read.parquet(cache).count() == len({r.text or "" for r in odd_docs.collect()})


def test_empty_tables_give_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    token_files.write_token_files(docs, os.path.join(default_folder(), "byte_bpe_50k.json"), str(tmp_path / "corpus"))
    assert token_files.read_token_files(spark, str(tmp_path / "corpus")).count() == 0
    assert token_counts.count_tokens(docs, os.path.join(default_folder(), "word_bpe_49k.json"), str(tmp_path / "c")).count() == 0
    assert personal_data.find_personal_data(docs).count() == 0
    assert quality.score_quality(docs, labels).count() == 0
    assert toxicity.score_toxicity(docs, labels).count() == 0
    assert page_text.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    """The four patterns with their checks, run as they are written."""
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
            checks = {"email": True, "ip": all(int(p) <= 255 for p in m.group().split(".") if kind == "ip"),
                      "card": 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
                      "phone": 9 <= len(digits) <= 15}
            if checks[kind]:
                yield m.start(), m.end(), kind


def test_personal_data_patterns_on_random_strings():
    random = np.random.default_rng(1)
    parts = ["a.b", "@", "x-1.org", "_", "+", "4111 1111 1111 1111", "1.2.3.4", "256", ".", " ", "+1 (555) 010-9999", "0", "é"]
    for _ in range(3_000):
        text = "".join(random.choice(parts, 12))
        assert {(s.start, s.end, s.kind) for s in personal_data.pattern_spans(text)} == set(plain_spans(text)), text


def test_repeated_personal_data_is_found_without_its_usual_form():
    text = "Write to jane.roe@mail.example.com or call +1 (555) 010-9999. Later, Jane.Roe gave 555 010-9999 again; roe did not."
    base = personal_data.pattern_spans(text)
    found = [text[s.start:s.end] for s in personal_data.linked_mentions(text, base)]
    assert [s.kind for s in base] == ["email", "phone"]
    assert found == ["Jane.Roe", "555 010-9999"]
    assert personal_data.pattern_spans("9" * 200_000 + "a" * 200_000) == []


@pytest.mark.parametrize("text, mentions", [
    ("Call +49 30 1234567 today, or 030 1234567, or 0049 30 1234567; not 040 7654321.", ["030 1234567", "0049 30 1234567"]),
    ("Office +49 (0)30 1234567, that is +49 30 1234567 or 49 30 1234567.", ["49 30 1234567"]),
    ("Ask anna@mail.example.com; Anna knows, annabel does not.", ["Anna"]),
    ("From jo.ann.roe@mail.example.com: jo_ann_roe wrote, Jo did not.", ["jo_ann_roe"]),
    ("Card 4111 1111 1111 1111 and hr@mail.example.com; hr is short.", [])])
def test_mentions_are_found_by_strong_resemblance(text, mentions):  # made-up names and numbers
    assert [text[s.start:s.end] for s in personal_data.linked_mentions(text, personal_data.pattern_spans(text))] == mentions


def test_main_text_leaves_page_furniture_out(spark):
    html = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
      <div id="cookie-notice">We use cookies</div><main><article><h1>Title</h1><div class="body"><p>First  <a href=x>link</a>
      &lt;x&gt; para.<p>Second<br>line.</p><ul><li>one<li>two</ul></div><section class="comments"><p>A long reader comment on
      this article, longer than the article.</p></section></article></main><aside>More</aside><form>Name <input></form></body>"""
    rows = [(1, "u", html), (2, None, None), (3, "u", "<p>cut off <b"), (1, "u", html), (None, "u", "<div>" * 3_000 + "deep")]
    found = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = "Title\nFirst link <x> para.\nSecond line.\none\ntwo"
    assert [(r.page_id, r.text, r.n_chars) for r in found] == [
        (1, text, len(text)), (2, "", 0), (3, "cut off <b", 10), (1, text, len(text)), (None, "deep", 4)]


@pytest.mark.parametrize("page", [
    '<div class="layout has-sidebar"><article>{}</article><div class="sidebar">More</div></div>',
    '<form id="page"><div class="ad-free"><article>{}</article></div><div class="search">Find</div></form>',
    '<div class="with-nav"><div>{}</div></div><div class="menu">Home</div>',
    '<main><article>{}</article><div class="comments"><article>A reader says no.</article></div></main>'])
def test_wrappers_named_like_furniture_keep_their_article(page):
    article = '<div class="post-header"><h1>Title</h1></div><p>First long paragraph.</p><p>Second long paragraph.</p>'
    if "<article>" not in page:
        article = article.replace("post-header", "post-top")
    assert page_text.main_text(f"<body>{page.format(article)}</body>") == "Title\nFirst long paragraph.\nSecond long paragraph."


def test_every_dense_section_of_a_page_without_article_tags_is_kept():
    paragraph = "plain words " * 33
    long, short = (f"<div>{f'<p>{paragraph}</p>' * n}</div>" for n in (5, 3))
    menu = "<div>" + "<p><a href=x>Some link</a></p>" * 9 + "</div>"
    for page in (long + short, short + menu + long, f"<div>{long}</div>{menu}<div><div>{short}</div></div>"):
        assert page_text.main_text(f"<html><body>{page}</body></html>").split("\n") == [paragraph.strip()] * 8


def test_ordinal_regression_orders_three_grades():
    random = np.random.default_rng(2)
    grades = random.integers(0, 3, 600)
    texts = [" ".join(random.choice(["good", "fine"] if random.random() < g / 2 else ["zzz%%", "###"], 1)[0] for _ in range(40))
             for g in grades]
    features = np.array([quality.text_features(t) for t in texts])
    model = quality.fit_ordinal(features[:400], grades[:400])
    expected = model.expected(features[400:])
    assert (np.diff(model.thresholds) > 0).all()
    assert [expected[grades[400:] == g].mean() for g in range(3)] == sorted(expected[grades[400:] == g].mean() for g in range(3))
    assert (np.round(expected) == grades[400:]).mean() > 0.9


def labelled(spark, small):
    """Two kinds of documents with the labels of every row, and odd rows without labels."""
    rows = [(i, ("calm words about the weather today. " if i % 4 else "you are a blorgish fool today. ") * (1 + i % 5), 0)
            for i in range(small)]
    labels = [(i, 1 if i % 4 else 0, 0 if i % 4 else 1) for i in range(small)] + [(None, 1, 1), (3, None, None)]
    extra = [(small, None, 0), (small + 1, "", 0), (None, "no id", 0)]
    return (spark.createDataFrame(rows + extra, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_classifiers_on_held_out_documents(spark):
    docs, labels = labelled(spark, 400)
    from pyspark.sql import functions as F
    usable = F.col("doc_id") < 300
    toxic = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels, usable).collect()}
    good = {r.doc_id: r for r in quality.score_quality(docs, labels, usable=usable).collect()}
    assert len(toxic) == len(good) == 403
    assert all(toxic[i].predicted == (i % 4 == 0) for i in range(300, 400))
    assert all(good[i].selected == (i % 4 != 0) for i in range(300, 400))
    assert toxic[400].score == toxic[401].score < 0.5 and not good[400].selected


def test_negated_and_quoted_insults_weigh_less():
    weights = dict.fromkeys("he is not a fool she said you fool are".split(), 0.0) | {"fool": 4.0}
    plain, aimed, negated, quoted = (toxicity.clause_weight(c.split(), weights) for c in (
        "is a fool", "you are a fool", "is not a fool", "said a fool"))
    assert negated == quoted < plain < aimed


def test_checksums_are_unsigned(spark, odd_docs, tmp_path):
    token_files.write_token_files(odd_docs, os.path.join(default_folder(), "byte_bpe_50k.json"), str(tmp_path / "corpus"))
    for row in token_files.document_digests(spark, str(tmp_path / "corpus")).where("doc_id = 0").collect():
        assert (row.n_tokens, row.ids_crc32) == (1, zlib.crc32(b"\0\0\0\0"))


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_have_the_ids_of_the_whole_text(file):
    path = os.path.join(default_folder(), file)
    encoder = PieceEncoder(*read_tokenizer(path))
    # Deliberately odd strings, made up for the test: special strings, wide spaces, control characters,
    # letters that normalise to a letter and a combining mark.
    parts = [" ", "  ", "\t", "\n", "\x1c", "　", "\xa0", "\0", "word", "Ġ", "'ll", "12", ",", ".", "<|endoftext|>", "\U0001f600",
             "\u0130", "\u09dc"]
    dice = random.Random(5)
    for text in ["".join(dice.choices(parts, k=dice.randint(0, 30))) for _ in range(3_000)]:
        expected = encoder.library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected


def test_dictionary_sample_takes_slices_of_long_texts(spark):
    """Many partitions, and a text of which a third of the rows are copies. Made up for the test."""
    rows = [(f"{i} " * 30_000 if i % 3 else "the same text",) for i in range(1, 40)]
    found = token_files.sample_slices(spark.createDataFrame(rows, "text string").repartition(30))
    assert len(found) == 27 and {len(t) for t in found} == {13, token_files.SLICE_CHARS}
    assert token_files.sample_slices(spark.createDataFrame([("",)], "text string")) == []
