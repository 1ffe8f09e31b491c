"""File sources and sinks: e-book archives, Markdown export, JSON lines, tokenizer tables."""

from __future__ import annotations

import glob
import os
import zipfile

import pytest

from scriptorium.operators import bpe, epub
from scriptorium.sinks.jsonl import export_markdown, read_jsonl, write_jsonl
from scriptorium.sources.epub import read_epub_items

OPF = """<?xml version='1.0' encoding='utf-8'?>
<package xmlns="http://www.idpf.org/2007/opf" version="3.0">
  <manifest>
    <item id="c2" href="text/b.xhtml" media-type="application/xhtml+xml"/>
    <item id="css" href="style.css" media-type="text/css"/>
    <item id="c1" href="text/a.xhtml" media-type="application/xhtml+xml"/>
  </manifest>
  <spine><itemref idref="c1"/><itemref idref="c2"/></spine>
</package>"""
CONTAINER = """<?xml version="1.0"?>
<container xmlns="urn:oasis:names:tc:opendocument:xmlns:container" version="1.0">
  <rootfiles><rootfile full-path="OEBPS/content.opf" media-type="application/oebps-package+xml"/></rootfiles>
</container>"""


def _make_epub(path: str) -> None:
    """A small e-book made up for the test: manifest order differs from reading order."""
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("mimetype", "application/epub+zip")
        z.writestr("META-INF/container.xml", CONTAINER)
        z.writestr("OEBPS/content.opf", OPF)
        z.writestr("OEBPS/text/a.xhtml", "<html><body><h1>Eins</h1></body></html>")
        z.writestr("OEBPS/text/b.xhtml", "<html><body><h2>Zwei</h2></body></html>")
        z.writestr("OEBPS/style.css", "p{}")


def test_read_epub_archives(spark, scratch_dir):
    _make_epub(os.path.join(scratch_dir, "buch.epub"))
    with open(os.path.join(scratch_dir, "kaputt.epub"), "wb") as f:
        f.write(b"not a zip")  # a broken archive, made up for the test
    items = read_epub_items(spark, scratch_dir)
    rows = sorted((os.path.basename(r.book_path), r.manifest_idx, r.spine_idx, r.media_type, r.error is None)
                  for r in items.collect())
    assert rows[:3] == [("buch.epub", 0, 1, "application/xhtml+xml", True),
                        ("buch.epub", 1, None, "text/css", True),
                        ("buch.epub", 2, 0, "application/xhtml+xml", True)]
    assert rows[3][0] == "kaputt.epub" and not rows[3][4]
    good = items.where("error IS NULL")
    got = sorted((r.item_idx, r.doc_key, "Eins" in r.html) for r in epub.explode_epub(good).collect())
    assert got == [(0, "buch", False), (1, "buch", True)]


def test_export_markdown_one_file_per_document(spark, scratch_dir):
    df = spark.createDataFrame([("a", "md", "# A\n"), ("a", "rtf", "B"), ("b", "md", "C")],
                               "doc_key string, source_format string, markdown string")
    out = os.path.join(scratch_dir, "export")
    written = export_markdown(df, out).collect()
    assert len(written) == 3
    found = {}
    for p in glob.glob(os.path.join(out, "*", "*.md")):
        with open(p, encoding="utf-8") as f:
            found[os.path.relpath(p, out)] = f.read()
    assert found == {"md/a.md": "# A\n", "rtf/a.md": "B", "md/b.md": "C"}


def test_jsonl_append_and_overwrite(spark, scratch_dir):
    df = spark.createDataFrame([(1, "ä", None)], "id long, a string, b string")
    out = os.path.join(scratch_dir, "jl")
    assert write_jsonl(df, out, mode="append") == 1
    assert write_jsonl(df, out, mode="append") == 1
    assert read_jsonl(spark, out, df.schema).count() == 2
    write_jsonl(df, out, mode="overwrite")
    back = read_jsonl(spark, out, df.schema).collect()
    assert [tuple(r) for r in back] == [(1, "ä", None)]
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(os.path.join(out, "part-*")))
    assert "ä" in text and '"b"' not in text


def test_tokenizer_tables_round_trip(spark, scratch_dir):
    trained = bpe.TrainedBPE(vocab=[("<s>", 0, True), ("a", 1, False), ("b", 2, False), ("ab", 3, False)],
                             merges=[("a", "b")], rounds=1)
    trained.vocab_df(spark).write.parquet(os.path.join(scratch_dir, "tok", "vocab"))
    trained.merges_df(spark).write.parquet(os.path.join(scratch_dir, "tok", "merges"))
    back = bpe.load_trained(spark, os.path.join(scratch_dir, "tok"))
    assert back.vocab == trained.vocab and back.merges == trained.merges
