"""Input that once stopped a job or lost text, and checks of imports and appended records."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest

from scriptorium.functions.html import html_to_markdown_text
from scriptorium.functions.markdown import tidy_lines
from scriptorium.operators import corpus, curate, epub
from scriptorium.operators.dataset import validate_schema
from scriptorium.sources.epub import package_items

TS = dt.datetime(2026, 1, 2, 3, 4, 5)
SHEET = "row_id long, instruction string, output string, tags string, source string, license string"


def test_empty_corpus_file_has_no_words(spark):
    files = spark.createDataFrame([(b"",), (b"ab ab",), (None,)], "content binary").repartition(3)
    assert {(r.piece, r.n) for r in corpus.corpus_word_counts(files, []).collect()} == {("\u0120ab", 2)}
    assert corpus.corpus_word_counts(files.where("length(content) = 0"), []).count() == 0


def test_first_files_by_path(spark):
    files = spark.createDataFrame([(i, f"corpus/{9 - i}.txt", bytes(i)) for i in range(9)], "file_id long, path string, content binary")
    assert {r.file_id for r in corpus.first_files(files, 3).collect()} == {8, 7, 6}
    assert corpus.first_files(files, None).count() == 9


def test_broken_books_have_codes(spark):
    # Made-up package items for the test.
    items = [(5, 1, "b.epub", 0, 0, epub.XHTML, None), (4, 1, "a.epub", 1, 1, epub.XHTML, ""), (6, 2, "c.epub", 0, None, "text/css", None), (7, 3, "d.epub", 0, 0, epub.XHTML, "")]
    rows = spark.createDataFrame(items, "item_id long, book_id long, book_path string, manifest_idx int, spine_idx int, media_type string, html string")
    assert {tuple(r) for r in epub.epub_rejects(rows).collect()} == {(1, "a.epub", "missing_html"), (2, "c.epub", "no_document")}


def test_item_names_may_hold_escaped_blanks():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        z.writestr("META-INF/container.xml", '<container><rootfiles><rootfile full-path="OPS/p.opf"/></rootfiles></container>')
        z.writestr("OPS/p.opf", '<package><manifest><item id="a" href="Teil%201.xhtml" media-type="application/xhtml+xml"/></manifest><spine/></package>')
        z.writestr("OPS/Teil 1.xhtml", "<p>eins</p>")
    assert [r["html"] for r in package_items("x.epub", data.getvalue())] == ["<p>eins</p>"]


def test_rendered_markdown_keeps_its_marks():
    text = "**Fett** am Anfang\n1.5 Liter\n- eins\n\n---\n\n```\n# kein Titel\n\n\n-x\n```\n#  Titel\n"
    assert tidy_lines(text, rendered=True) == "**Fett** am Anfang\n1.5 Liter\n\n- eins\n\n---\n\n```\n# kein Titel\n\n\n-x\n```\n\n# Titel\n"
    assert tidy_lines("-eins\n3.drei") == "- eins\n3. drei\n"


def test_list_items_keep_all_of_their_blocks():
    page = "<ol><li><p>eins</p><p>mehr</p><ul><li>innen</li></ul><pre>a\nb</pre></li><li>zwei</li></ol><p>Ende</p>"
    assert html_to_markdown_text(page) == "1. eins\n\n   mehr\n\n   - innen\n\n   ```\n   a\n   b\n   ```\n\n2. zwei\n\nEnde\n"


def test_filter_and_later_pages(spark):
    rows = spark.createDataFrame([(f"{i:02}", "2026", "Akte_Ä.md" if i % 2 else None) for i in range(50)], "qa_id string, created_at string, source_file string")
    assert curate.filter_source(rows, "akte_ä").count() == 25
    assert curate.filter_source(rows, "x").count() == 0
    page = [(r.pos, r.qa_id) for r in curate.page_records(rows, 10, 2, "AKTE").orderBy("pos").collect()]
    assert page == [(21 + i, f"{41 + 2 * i:02}") for i in range(5)]


def test_schema_check_shuffles_no_texts(spark, small):
    from scriptorium.session import load_table

    plan = validate_schema(load_table(spark, small, "qa_records"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and all("output" not in line for line in plan[:plan.index("Project [qa_id")].splitlines())
