"""E-book archives (EPUB) → one row per package item, read in parallel from the files.

An EPUB is a zip file whose OPF package document lists the items (manifest) and the
reading order (spine). Each archive is opened by one task with the standard library
(``zipfile``, ``xml.etree``) inside ``mapInPandas``; the result has the shape of a stored
item table, so the e-book operators work on either.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
import xml.etree.ElementTree as ET
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ITEMS = T.StructType([
    T.StructField("book_path", T.StringType()),
    T.StructField("manifest_idx", T.IntegerType()),
    T.StructField("spine_idx", T.IntegerType()),
    T.StructField("media_type", T.StringType()),
    T.StructField("href", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("error", T.StringType()),
])

TEXT_TYPES = ("application/xhtml+xml", "text/html", "text/css")


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def package_items(path: str, data: bytes) -> list[dict]:
    """Items of one archive in manifest order; a broken archive gives one row with error."""
    try:
        z = zipfile.ZipFile(io.BytesIO(data))
        container = ET.fromstring(z.read("META-INF/container.xml"))
        opf_path = next(e.get("full-path") for e in container.iter() if _local(e.tag) == "rootfile")
        opf = ET.fromstring(z.read(opf_path))
        base = posixpath.dirname(opf_path)
        manifest = [e for e in opf.iter() if _local(e.tag) == "item"]
        spine = [e.get("idref") for e in opf.iter() if _local(e.tag) == "itemref"]
        order = {idref: i for i, idref in enumerate(spine)}
        rows = []
        for i, e in enumerate(manifest):
            href = e.get("href") or ""
            media = e.get("media-type") or ""
            member = posixpath.normpath(posixpath.join(base, unquote(href)))
            html = None
            if media in TEXT_TYPES:
                try:
                    html = z.read(member).decode("utf-8")
                except (KeyError, UnicodeDecodeError):
                    html = None
            rows.append({"book_path": path, "manifest_idx": i, "spine_idx": order.get(e.get("id")),
                         "media_type": media, "href": href, "member": member, "html": html, "error": None})
        return rows
    except Exception as exc:  # a broken archive becomes a reject row, the job goes on
        return [{"book_path": path, "manifest_idx": None, "spine_idx": None, "media_type": None,
                 "href": None, "member": None, "html": None, "error": f"{type(exc).__name__}: {exc}"}]


def _explode(batches):
    for pdf in batches:
        rows = [r for p, c in zip(pdf["path"], pdf["content"]) for r in package_items(p, bytes(c))]
        yield pd.DataFrame(rows, columns=ITEMS.fieldNames())


def read_epub_items(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Package items of every '.epub' file below ``path`` (one file or a folder).

    Adds ``book_id`` (hash of the archive path) and ``item_id`` so the result joins the
    e-book operators; archives that cannot be read keep one row with ``error`` set.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.epub")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    files = reader.load(path).select("path", "content")
    items = files.mapInPandas(_explode, ITEMS)
    book_id = F.xxhash64("book_path")
    return items.select(book_id.alias("book_id"),
                        F.xxhash64("book_path", "manifest_idx").alias("item_id"), "*")


DOCUMENTS = "file_id long, path string, item_idx int, member string, html string, error string"


def _book_documents(path: str, data: bytes) -> list[tuple]:
    """(item_idx, member, html, error) of one book's documents, or one row with the error of a broken book."""
    items = package_items(path, data)
    documents = [i for i in items if i["media_type"] == "application/xhtml+xml"]
    lost = [i["member"] for i in documents if i["html"] is None]
    error = next((i["error"] for i in items if i["error"]), None) or (f"missing or not UTF-8: {lost[0]}" if lost else None if documents else "no document")
    return [(None, None, None, error)] if error else [(n, i["member"], i["html"], None) for n, i in enumerate(documents)]


def _open_books(batches):
    for pdf in batches:
        for file_id, path, content in zip(pdf["file_id"], pdf["path"], pdf["content"]):
            rows = [(file_id, path, *r) for r in _book_documents(path, bytes(content or b""))]
            yield pd.DataFrame(rows, columns=["file_id", "path", "item_idx", "member", "html", "error"]).astype({"item_idx": "Int32"})


def archive_documents(files: DataFrame) -> DataFrame:
    """XHTML documents of the e-book archives in ``files`` (file_id, path, content), in package order.

    A broken book gives one row with ``error`` alone. A book is judged in the task that opens
    it, so nothing is shuffled.
    """
    return files.where(F.col("path").endswith(".epub")).select("file_id", "path", "content").mapInPandas(_open_books, DOCUMENTS)
