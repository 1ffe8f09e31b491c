"""Named queries over the stored file listing: Markdown and rich-text documents.

Each takes a session and the folder holding the raw tables and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions import markdown as md
from scriptorium.functions import richtext
from scriptorium.functions.rtf import text_of_rtf
from scriptorium.functions.text import decode_strict, extension, file_name, folder, remove_control as rm_control
from scriptorium.functions.text import remove_unprintable as rm_unprintable
from scriptorium.functions.text import stem
from scriptorium.operators import domain, windows
from scriptorium.operators.dataset import license_of
from scriptorium.operators.metadata import document_metadata
from scriptorium.session import load_table, utc_now
from scriptorium.sources.files import scan_files as scan_op

MD_SUFFIX = ".md"
RTF_SUFFIX = ".rtf.txt"


def _files(spark, base):
    return load_table(spark, base, "source_files")


def markdown_sources(spark: SparkSession, base: str) -> DataFrame:
    """(doc_key, text) of every '.md' file, decoded as strict UTF-8."""
    f = _files(spark, base).where(F.col("path").endswith(MD_SUFFIX))
    key = F.regexp_replace(file_name("path"), r"\.md$", "")
    return f.select(key.alias("doc_key"), decode_strict("content").alias("text")).where(F.col("text").isNotNull())


def rtf_sources(spark: SparkSession, base: str) -> DataFrame:
    """(doc_key, path, text) of every '.rtf.txt' file; text null when not valid UTF-8."""
    f = _files(spark, base).where(F.col("path").endswith(RTF_SUFFIX))
    key = F.regexp_replace(file_name("path"), r"\.rtf\.txt$", "")
    return f.select(key.alias("doc_key"), "path", decode_strict("content").alias("text"))


def clean_markdown(spark: SparkSession, base: str) -> DataFrame:
    return markdown_sources(spark, base).select("doc_key", md.clean_markdown("text").alias("markdown"))


def markdown_to_text(spark: SparkSession, base: str) -> DataFrame:
    return clean_markdown(spark, base).select("doc_key", md.markdown_to_text("markdown").alias("text"))


def remove_control(spark: SparkSession, base: str) -> DataFrame:
    return markdown_sources(spark, base).select("doc_key", rm_control("text").alias("text"))


def remove_unprintable(spark: SparkSession, base: str) -> DataFrame:
    return rtf_sources(spark, base).where(F.col("text").isNotNull()).select(
        "doc_key", rm_unprintable("text").alias("text"))


def remove_footer(spark: SparkSession, base: str) -> DataFrame:
    return rtf_sources(spark, base).where(F.col("text").isNotNull()).select(
        "doc_key", richtext.remove_footer("text").alias("text"))


def italic_to_quote(spark: SparkSession, base: str) -> DataFrame:
    return rtf_sources(spark, base).where(F.col("text").isNotNull()).select(
        "doc_key", richtext.italic_to_quote("text").alias("text"))


def rtf_text_to_markdown(spark: SparkSession, base: str) -> DataFrame:
    return rtf_sources(spark, base).where(F.col("text").isNotNull()).select(
        "doc_key", F.lit("rtf").alias("source_format"), richtext.clean_rtf_text("text").alias("markdown"))


def delivered_rtf(spark: SparkSession, base: str) -> DataFrame:
    """(file_id, path, source) of every delivered '.rtf' file; source null when it isn't rich text in valid UTF-8."""
    files = load_table(spark, base, "inbox_files").where(F.col("path").endswith(".rtf"))
    text = decode_strict("content")
    return files.select("file_id", "path", F.when(text.startswith("{\\rtf"), text).alias("source"))


def rtf_files_to_markdown(spark: SparkSession, base: str) -> DataFrame:
    """Undecoded rich-text files as cleaned Markdown: (file_id, doc_key, markdown)."""
    key = F.regexp_replace(file_name("path"), r"\.rtf$", "")
    return delivered_rtf(spark, base).where("source is not null").select(
        "file_id", key.alias("doc_key"), richtext.clean_rtf_text(text_of_rtf("source")).alias("markdown"))


def _undecodable(spark: SparkSession, base: str, *suffixes: str) -> DataFrame:
    """(path, error) of stored and newly delivered files with these endings that are not valid UTF-8."""
    files = [load_table(spark, base, table).select("path", "content") for table in ("source_files", "inbox_files")]
    named = F.lit(False)
    for suffix in suffixes:
        named = named | F.col("path").endswith(suffix)
    broken = files[0].unionByName(files[1]).where(named).where(decode_strict("content").isNull())
    return broken.select("path", F.lit("content is not valid UTF-8").alias("error"))


def rtf_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rich-text files that give no Markdown text, since they are not valid UTF-8."""
    return _undecodable(spark, base, RTF_SUFFIX, ".rtf")


def markdown_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Markdown files that drop out of every document job, since they are not valid UTF-8."""
    return _undecodable(spark, base, MD_SUFFIX)


def store_markdown(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned Markdown per (doc_key, source_format): 'md' files and rich-text files."""
    a = clean_markdown(spark, base).select("doc_key", F.lit("md").alias("source_format"), "markdown")
    b = rtf_text_to_markdown(spark, base)
    return a.unionByName(b).withColumn("n_chars", F.length("markdown").cast("long"))


def tokenized_docs(spark: SparkSession, base: str) -> DataFrame:
    return clean_markdown(spark, base).select("doc_key", windows.word_tokens("markdown").alias("tokens"))


def sliding_windows(spark: SparkSession, base: str, window: int = windows.WINDOW,
                    stride: int = windows.STRIDE) -> DataFrame:
    return windows.sliding_windows(tokenized_docs(spark, base), window=window, stride=stride)


def windows_per_doc(spark: SparkSession, base: str) -> DataFrame:
    return windows.windows_per_doc(tokenized_docs(spark, base))


def file_md5(spark: SparkSession, base: str) -> DataFrame:
    return _files(spark, base).select("file_id", F.md5("content").alias("md5"),
                                      F.length("content").cast("long").alias("n_bytes"))


def path_stem(spark: SparkSession, base: str) -> DataFrame:
    name = file_name("path")
    return _files(spark, base).select("file_id", folder("path").alias("folder"), name.alias("name"),
                                      stem(name).alias("stem"), extension(name).alias("extension"))


def scan_files(spark: SparkSession, base: str, folder_: str = "data/markdown", suffix: str = ".md") -> DataFrame:
    return scan_op(_files(spark, base), folder_, suffix)


def pdf_metadata_catalog(spark: SparkSession, base: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    files = _files(spark, base).where(F.col("path").endswith(MD_SUFFIX))
    return document_metadata(files, run_ts or utc_now())


def infer_license(spark: SparkSession, base: str) -> DataFrame:
    return markdown_sources(spark, base).select("doc_key", license_of("text").alias("license"))


def tag_domain_tokens(spark: SparkSession, base: str) -> DataFrame:
    docs = clean_markdown(spark, base).withColumnRenamed("markdown", "text")
    return domain.tag_domain_tokens(docs, load_table(spark, base, "token_catalog"))


def tag_domain_tokens_text(spark: SparkSession, base: str) -> DataFrame:
    """(doc_key, text) with surface forms replaced by their domain tokens."""
    return tag_domain_tokens(spark, base).select("doc_key", F.col("tagged").alias("text"))


def detag_domain_tokens(spark: SparkSession, base: str) -> DataFrame:
    rules = domain.catalog_rules(load_table(spark, base, "token_catalog"))
    return tag_domain_tokens_text(spark, base).select("doc_key", domain.detag(F.col("text"), rules).alias("text"))


def domain_token_counts(spark: SparkSession, base: str) -> DataFrame:
    return domain.domain_token_counts(tag_domain_tokens(spark, base), load_table(spark, base, "token_catalog"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables that state what some queries above return.

FILE_MD5_SQL = """
SELECT file_id, md5(content) AS md5, octet_length(content) AS n_bytes FROM source_files"""

PATH_STEM_SQL = """
WITH n AS (SELECT file_id, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
                  regexp_extract(path, '[^/]*$', 0) AS name FROM source_files)
SELECT file_id, folder, name,
       CASE WHEN regexp_matches(name, '^.+\\.[^.]*$') THEN regexp_extract(name, '^(.+)\\.[^.]*$', 1) ELSE name END AS stem,
       CASE WHEN regexp_matches(name, '^.+\\.[^.]*$') THEN regexp_extract(name, '^.+\\.([^.]*)$', 1) ELSE '' END AS extension
FROM n"""

SCAN_MARKDOWN_FILES_SQL = """
SELECT file_id, path, substr(path, length('data/markdown/') + 1) AS name, length
FROM source_files
WHERE starts_with(path, 'data/markdown/') AND NOT contains(substr(path, length('data/markdown/') + 1), '/')
  AND ends_with(path, '.md') AND path <> 'data/markdown/.md'"""
