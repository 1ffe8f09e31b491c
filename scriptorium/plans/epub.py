"""Named queries over stored e-book items: package listing, chapter joining, headings,
HTML → Markdown conversion and the cleaned Markdown text per book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions import html as h
from scriptorium.functions import markdown as md
from scriptorium.operators import epub
from scriptorium.session import load_table
from scriptorium.sources.epub import archive_documents


def _items(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "epub_items")


def explode_epub(spark: SparkSession, base: str) -> DataFrame:
    return epub.explode_epub(_items(spark, base))


def epub_rejects(spark: SparkSession, base: str) -> DataFrame:
    return epub.epub_rejects(_items(spark, base))


def join_chapters(spark: SparkSession, base: str) -> DataFrame:
    return epub.join_chapters(explode_epub(spark, base)).select("book_id", "doc_key", "n_chapters", "text")


def html_headings(spark: SparkSession, base: str) -> DataFrame:
    e = explode_epub(spark, base).select("book_id", "item_idx", F.posexplode(h.html_headings("html")).alias("ordinal", "hd"))
    return e.select("book_id", "item_idx", F.col("ordinal").cast("int").alias("ordinal"),
                    F.col("hd.level").alias("level"), F.col("hd.text").alias("text"),
                    F.concat(F.repeat(F.lit("#"), F.col("hd.level")), F.lit(" "), F.col("hd.text")).alias("markdown"))


def html_to_markdown(spark: SparkSession, base: str) -> DataFrame:
    """(book_id, item_idx, doc_key, markdown) of every chapter of a good book."""
    return explode_epub(spark, base).select("book_id", "item_idx", "doc_key",
                                            h.html_to_markdown("html").alias("markdown"))


def epub_to_markdown(spark: SparkSession, base: str) -> DataFrame:
    """One cleaned Markdown text per good book, chapters in reading order.

    Reading order is the spine position; items outside the spine follow in package order.
    """
    j = epub.judged_items(_items(spark, base)).where(~F.col("broken"))
    chapters = j.select("book_id", epub.book_key(F.col("book_path")).alias("doc_key"),
                        F.struct(F.coalesce("spine_idx", F.lit(1 << 30)).alias("s"), F.col("item_idx").alias("i")).alias("order"),
                        h.html_to_markdown("html").alias("markdown"))
    joined = epub.join_chapters(chapters, text="markdown", order="order")
    return joined.select("doc_key", F.lit("epub").alias("source_format"),
                         md.clean_rendered("text").alias("markdown"), "n_chapters")


def pages_to_clean_markdown(spark: SparkSession, base: str) -> DataFrame:
    """Raw web pages rendered as Markdown and cleaned: (page_id, url, markdown)."""
    pages = load_table(spark, base, "pages")
    return pages.select("page_id", "url", md.clean_rendered(h.html_to_markdown("html")).alias("markdown"))


def opened_archives(spark: SparkSession, base: str) -> DataFrame:
    """Documents of the delivered e-book archives, and one row with ``error`` for each broken one."""
    return archive_documents(load_table(spark, base, "inbox_files"))


def read_epub_archives(spark: SparkSession, base: str) -> DataFrame:
    """(file_id, item_idx, doc_key, member, html) for every document of the delivered good books."""
    found = opened_archives(spark, base).where("error is null")
    return found.select("file_id", "item_idx", epub.book_key(F.col("path")).alias("doc_key"), "member", "html")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw item table that state what two queries above return.

EXPLODE_EPUB_SQL = """
WITH docs AS (SELECT * FROM epub_items WHERE media_type = 'application/xhtml+xml'),
     good AS (SELECT book_id FROM docs GROUP BY book_id HAVING count(*) = count(html))
SELECT d.book_id,
       CAST(row_number() OVER (PARTITION BY d.book_id ORDER BY manifest_idx, item_id) - 1 AS INTEGER) AS item_idx,
       regexp_replace(regexp_extract(book_path, '[^/]*$', 0), '\\.epub$', '') AS doc_key, html
FROM docs d JOIN good g ON d.book_id = g.book_id"""

JOIN_CHAPTERS_SQL = f"""
SELECT book_id, doc_key, CAST(count(*) AS INTEGER) AS n_chapters,
       string_agg(html, chr(10) || chr(10) || '---' || chr(10) || chr(10) ORDER BY item_idx) AS text
FROM ({EXPLODE_EPUB_SQL}) GROUP BY book_id, doc_key"""
