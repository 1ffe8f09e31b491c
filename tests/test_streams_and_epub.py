"""Streams equal their batch form and survive a restart; e-book items and answers."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F
from scriptorium.operators import answers as ans
from scriptorium.operators import epub
from scriptorium.plans import answers as answer_plans


def test_rerun_appends_nothing(spark, small):
    recs = answer_plans.qa_records(spark, small)
    assert ans.new_records_only(recs, recs).count() == 0


# Made-up e-book items for the test: book 1 is good (manifest order differs from reading
# order), book 2 has a document without html, book 3 holds only a stylesheet.
ITEMS = [
    (1, 1, "x/eins.epub", 2, 0, "application/xhtml+xml", "<html><body><h1>B</h1></body></html>"),
    (2, 1, "x/eins.epub", 0, 1, "application/xhtml+xml", "<html><head><title>t</title></head><body><h2>A &amp; <i>b</i></h2><p>p</p></body></html>"),
    (3, 1, "x/eins.epub", 1, None, "text/css", "p{}"),
    (4, 2, "x/zwei.epub", 0, 0, "application/xhtml+xml", None),
    (5, 2, "x/zwei.epub", 1, 1, "application/xhtml+xml", "<p>x</p>"),
    (6, 3, "x/drei.epub", 0, None, "text/css", "p{}"),
]
SCHEMA = "item_id long, book_id long, book_path string, manifest_idx int, spine_idx int, media_type string, html string"


def test_explode_epub_and_rejects(spark):
    items = spark.createDataFrame(ITEMS, SCHEMA)
    got = sorted((r.book_id, r.item_idx, r.doc_key) for r in epub.explode_epub(items).collect())
    assert got == [(1, 0, "eins"), (1, 1, "eins")]
    assert sorted(r.book_id for r in epub.epub_rejects(items).collect()) == [2, 3]
    chapters = epub.join_chapters(epub.explode_epub(items)).first()
    assert chapters.n_chapters == 2
    assert chapters.text.split("\n\n---\n\n")[0].startswith("<html><head>")


def test_headings_and_markdown(spark):
    from scriptorium.functions.html import headings_of, html_to_markdown_text

    assert headings_of(ITEMS[1][6]) == [(2, "A & b")]
    assert html_to_markdown_text(ITEMS[1][6]) == "## A & b\n\np\n"


def test_parse_answers_rules(spark):
    # Made-up model answers for the test.
    rows = [
        (1, "<think>plan {x}</think>\nHier: {\"qa_pairs\":[{\"instruction\":\"F\",\"output\":\"A\"}]} Ende"),
        (2, "kein json"),
        (3, "{\"qa_pairs\": []}"),
        (4, "{\"other\": 1}"),
        (5, "```json\n{\"qa_pairs\":[{\"instruction\":\"F\"},{\"instruction\":\"G\",\"input\":\"i\",\"output\":\"B\"}]}\n```"),
        (6, None),
        (7, "{broken"),
    ]
    df = spark.createDataFrame([(i, "d", "md", 0, c) for i, c in rows],
                               "answer_id long, doc_key string, source_format string, window_idx int, content string")
    parsed = {r.answer_id: [tuple(p) for p in r.pairs] for r in ans.parse_answers(df).collect()}
    assert parsed == {1: [("F", None, "A")], 5: [("F", None, None), ("G", "i", "B")]}
    rej = sorted((r.answer_id, r.ordinal, r.reason) for r in ans.qa_rejects(df).collect())
    assert rej == [(2, None, "no_json"), (3, None, "no_pairs"), (4, None, "no_pairs"), (5, 0, "missing_field"),
                   (6, None, "no_json"), (7, None, "no_json")]
    ids = ans.record_ids(df).select("id").collect()
    # answers 1 and 5 share document, window, position 0 and question, so their ids agree
    assert len(ids) == 3 and len({r.id for r in ids}) == 2 and all(len(r.id) == 64 for r in ids)


def test_markdown_of_whole_documents():
    from scriptorium.functions.html import html_to_markdown_text

    page = """<html><head><title>T</title></head><body><h1>A <i>b</i> <a href="x">c</a></h1><p>one<br/>two <b>three</b></p>
        <ul><li><pre>x = 1</pre></li><li><h2>In a list</h2></li><li>last<ol><li>inner</li></ol></li></ul><p>end</p>
        <table><tr><th>a</th><th>b</th></tr><tr><td>1<br/>2</td></tr></table></body></html>"""
    assert html_to_markdown_text(page) == ("# A b c\n\none  \ntwo **three**\n\n- ```\n  x = 1\n  ```\n- ## In a list\n- last\n  1. inner\n\nend\n\n"
                                           "| a | b |\n|---|---|\n| 1 2 |  |\n")
