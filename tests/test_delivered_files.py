"""Delivered rich-text files and e-book archives, redirects, completed licenses and refreshed records."""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import os
import zipfile

import pytest

from compare import bag
from scriptorium.functions.rtf import rtf_text
from scriptorium.operators.answers import whole_window_generator
from scriptorium.operators.dataset import stale_files
from scriptorium.operators.licenses import fill_unknown_licenses
from scriptorium.operators.redirects import resolve_redirects
from scriptorium.operators.refresh import refresh_changed
from scriptorium.plans import answers, documents, epub, jobs, records
from scriptorium.session import load_table
from scriptorium.sources.epub import archive_documents

TS = dt.datetime(2026, 1, 2, 3, 4, 5)


@pytest.mark.parametrize("source, text", [
    (r"{\rtf1\ansi{\fonttbl{\f0 Arial;}}{\colortbl;\red0;}{\info{\title T}}{\*\generator G;}\f0\b Fett\b0  normal\par Zeile}", "Fett normal\nZeile"),
    (r"{\rtf1 Stra\'dfe \'80 5\line a\tab b\\ \{c\}}", "Straße € 5\na\tb\\ {c}"),
    (r"{\rtf1 \u8211 ? x \u-10179 ?\u-8704 ?! \u228\'e4 \uc0\u8364 5}", "– x 😀! ä €5"),
    ("{\\rtf1 ein\r\nWort\\'e4 b}\n trailing", "einWortä b"),
    (r"{\rtf1 {\uc2\u8364 EU}R\u55357 ?.}", "€R."),
    (r"{\rtf1}", ""), (r"{\rtf1 " + "{" * 5000 + "tief", "tief"),
])
def test_text_of_rich_text_files(source, text):
    assert rtf_text(source) == text


PACKAGE = '<package><manifest>{}</manifest></package>'
ITEM = '<item id="{0}" href="{0}" media-type="application/xhtml+xml"/>'


def archive(package: str, items: str, **members: bytes) -> bytes:
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        z.writestr("META-INF/container.xml", f'<container><rootfiles><rootfile full-path="{package}"/><rootfile full-path="other.opf"/></rootfiles></container>')
        z.writestr(package, PACKAGE.format(items))
        for name, content in members.items():
            z.writestr(name, content)
    return data.getvalue()


def test_documents_of_archives(spark):
    # Made-up archives, some of them broken on purpose.
    two = ITEM.format("b%20b.xhtml") + '<item id="s" href="s.css" media-type="text/css"/>' + ITEM.format("../a.xhtml")
    good = archive("OPS/p.opf", two, **{"OPS/b b.xhtml": "ä".encode(), "a.xhtml": b""})
    files = {"good.epub": good, "root.epub": archive("p.opf", ITEM.format("x"), x=b"<p/>"), "cut.epub": good[:-40], "empty.epub": b"", "none.epub": archive("p.opf", ""),
             "lacks.epub": archive("p.opf", two, **{"b b.xhtml": b"x"}), "bytes.epub": archive("p.opf", ITEM.format("x"), x=b"\xff"), "other.EPUB": good}
    rows = spark.createDataFrame([(n, "d/" + name, bytearray(data)) for n, (name, data) in enumerate(files.items())], "file_id long, path string, content binary")
    found = archive_documents(rows).collect()
    assert bag([r[:5] for r in found if r.error is None]) == bag([(0, "d/good.epub", 0, "OPS/b b.xhtml", "ä"), (0, "d/good.epub", 1, "a.xhtml", ""), (1, "d/root.epub", 0, "x", "<p/>")])
    assert sorted(r.path[2:] for r in found if r.error) == ["bytes.epub", "cut.epub", "empty.epub", "lacks.epub", "none.epub"]


def test_delivered_files_are_stored_or_rejected(spark, small, scratch_dir):
    inbox, out = load_table(spark, small, "inbox_files"), [os.path.join(scratch_dir, n) for n in ("md", "rtf-rejects", "items", "book-rejects")]
    jobs.delivered_rich_text(spark, small, *out[:2])
    jobs.delivered_books(spark, small, *out[2:])
    rtf, books = (inbox.where(inbox.path.endswith(e)).count() for e in (".rtf", ".epub"))
    assert spark.read.parquet(out[0]).count() + spark.read.json(out[1]).count() == rtf > 0
    assert spark.read.parquet(out[2]).select("file_id").distinct().count() + spark.read.json(out[3]).count() == books > 0
    assert epub.read_epub_archives(spark, small).count() == spark.read.parquet(out[2]).count()
    assert documents.rtf_files_to_markdown(spark, small).where("markdown rlike '[{}\\\\\\\\]' or markdown = ''").count() == 0


def test_long_ways_and_loops(spark):
    # The latest row of a source counts: "l" leads into the loop, not to the end.
    rows = [(i, f"n{i}", f"n{i + 1}") for i in range(100)] + [(200, "self", "self"), (201, "p", "q"), (202, "q", "p"), (203, "l", "p"), (100, "l", "end"), (204, None, "x"), (205, "n", "n50")]
    got = {r.source: tuple(r)[1:] for r in resolve_redirects(spark, spark.createDataFrame(rows, "redirect_id long, source string, target string")).collect()}
    want = {f"n{i}": ("n100", 100 - i, "ok") for i in range(100)} | {s: (None, None, "loop") for s in ("self", "p", "q", "l")} | {"n": ("n100", 51, "ok")}
    assert got == want
    assert resolve_redirects(spark, spark.createDataFrame([], "redirect_id long, source string, target string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_licenses_equal_brute_force(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    listed = {(r.qa_id, r.source_file): (r.license, r.source) for r in records.enrich_metadata(spark, base).collect()}
    texts = {r.doc_key: r.license for r in documents.infer_license(spark, base).collect()}
    current = {}
    for r in sorted(load_table(spark, base, "source_files").select("path", "modified_at", "file_id").collect(), key=lambda r: (r.modified_at, r.file_id)):
        current[r.path] = r.file_id
    assert len(current) == load_table(spark, base, "source_files").count()  # so a text license belongs to its path
    want = []
    for r in load_table(spark, base, "qa_records").collect():
        row, (license_, source) = r.asDict(), listed[r.qa_id, r.source_file]
        in_text = texts.get(os.path.basename(r.file_path)[:-3]) if r.file_path in current and r.file_path.endswith(".md") else None
        options = [(r.license, "record"), (license_, "metadata"), (in_text, "text"), ("Unbekannt", "none")]
        row["license"], origin = next(o for o in options if o[0] not in (None, "", "Unbekannt") or o[1] == "none")
        row["source"] = r.source if r.source not in (None, "", "Unbekannt") else source
        want.append((*row.values(), origin))
    got = records.fill_unknown_licenses(spark, base)
    assert bag(got.collect()) == bag(want)
    again = fill_unknown_licenses(got.drop("license_from"), load_table(spark, base, "pdf_meta"), load_table(spark, base, "source_files"))
    assert bag(again.drop("license_from").collect()) == bag(got.drop("license_from").collect())


def test_only_changed_documents_are_asked_again(spark, small):
    old, files, meta = (load_table(spark, small, n) for n in ("qa_records", "source_files", "pdf_meta"))
    new = answers.refresh_changed_documents(spark, small, run_ts=TS)
    changed = {(r.file_path, r.file_hash_md5) for r in stale_files(old, files).where("status = 'changed'").collect()}
    good = {r.path: hashlib.md5(r.content).hexdigest() for r in files.collect() if r.path.endswith(".md") and r.content.decode("utf-8", "ignore").encode() == r.content}
    stays = [r for r in old.collect() if (r.file_path, r.file_hash_md5) not in changed or r.file_path not in good]
    made = [r for r in new.collect() if r.created_at.startswith("2026-01-02T03:04:05.0")]
    assert bag([r for r in new.collect() if r not in made]) == bag(stays) and len(stays) < old.count()
    assert made and all(r.file_hash_md5 == good[r.file_path] for r in made)

    def model(text):
        raise AssertionError("no window is left to ask for")
    assert bag(refresh_changed(spark, new, files, meta, model, TS).collect()) == bag(new.collect())


def test_failed_calls_keep_old_records(spark):
    # Made-up documents: "b" can't be answered, "d" has no text left, "e" hasn't changed.
    contents = {"a": b"neu", "b": b"kaputt", "d": b"", "e": b"alt"}
    files = spark.createDataFrame([(i, f"x/{k}.md", TS, bytearray(v)) for i, (k, v) in enumerate(contents.items())], "file_id long, path string, modified_at timestamp, content binary")
    columns = ("qa_id", "instruction", "input", "output", "source_file", "file_path", "file_hash_md5", "created_at", "license", "source")
    md5 = hashlib.md5(b"alt").hexdigest()
    rows = [(k, "F", "", "A", f"{k}.md", f"x/{k}.md", md5, "t", None, None) for k in "aabbcdee"]
    meta = spark.createDataFrame([], "filename string, line_id long, license string, source string")

    def model(text):
        if text == "kaputt":
            raise TimeoutError("no answer")
        return whole_window_generator(text)
    got = refresh_changed(spark, spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)), files, meta, model, TS).collect()
    assert sorted(r.qa_id for r in got if r.created_at == "t") == ["b", "b", "c", "e", "e"]
    assert [(r.output, r.file_path, r.file_hash_md5) for r in got if r.created_at != "t"] == [("neu", "x/a.md", hashlib.md5(b"neu").hexdigest())]
