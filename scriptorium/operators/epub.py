"""E-books as tables of package items: document items in package order, broken books
set aside, chapters joined into one text per book.

An e-book archive is stored as one row per package item (manifest position, reading
position, media type, XHTML). All per-book steps partition by ``book_id`` once; a book's
items are few, so one window over a book is a small group by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.functions.markdown import CHAPTER_SEPARATOR, join_in_order
from scriptorium.functions.text import file_name

XHTML = "application/xhtml+xml"


def book_key(path: Column) -> Column:
    """Archive file name without '.epub'."""
    return F.regexp_replace(file_name(path), r"\.epub$", "")


def judged_items(items: DataFrame) -> DataFrame:
    """Document items with ``item_idx`` (rank of manifest_idx within the book) and
    ``broken`` (some document item of the book has no html)."""
    docs = items.where(F.col("media_type") == XHTML)
    book = Window.partitionBy("book_id")
    ranked = Window.partitionBy("book_id").orderBy("manifest_idx", "item_id")
    return docs.select(
        "book_id", "book_path", "item_id", "manifest_idx", "spine_idx", "html",
        (F.row_number().over(ranked) - 1).cast("int").alias("item_idx"),
        F.max(F.col("html").isNull()).over(book).alias("broken"))


def explode_epub(items: DataFrame) -> DataFrame:
    """(book_id, item_idx, doc_key, html) for every document item of a good book."""
    j = judged_items(items).where(~F.col("broken"))
    return j.select("book_id", "item_idx", book_key(F.col("book_path")).alias("doc_key"), "html")


def epub_rejects(items: DataFrame) -> DataFrame:
    """(book_id, book_path, error) of books that lack a document's text (missing_html) or have no document (no_document)."""
    per_book = items.groupBy("book_id").agg(
        F.min_by("book_path", "item_id").alias("book_path"),
        F.count(F.when(F.col("media_type") == XHTML, 1)).alias("docs"),
        F.count(F.when((F.col("media_type") == XHTML) & F.col("html").isNull(), 1)).alias("missing"))
    error = (F.when(F.col("docs") == 0, F.lit("no_document"))
             .when(F.col("missing") > 0, F.lit("missing_html")))
    return per_book.select("book_id", "book_path", error.alias("error")).where(F.col("error").isNotNull())


def join_chapters(chapters: DataFrame, text: str = "html", order: str = "item_idx",
                  sep: str = CHAPTER_SEPARATOR) -> DataFrame:
    """One row per book: chapter texts in ``order`` joined by a rule line."""
    return chapters.groupBy("book_id", "doc_key").agg(
        F.count(F.lit(1)).cast("int").alias("n_chapters"),
        join_in_order(F.col(order), F.col(text), sep).alias("text"))
