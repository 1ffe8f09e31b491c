"""The operators applied to the whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.llm.labels import held_out
from scriptorium.llm.lexical_search import search_documents
from scriptorium.llm.license_scan import license_scanner
from scriptorium.llm.main_text import extract_main_text
from scriptorium.llm.mixing import mix_sources
from scriptorium.llm.near_duplicates import near_duplicate_classes
from scriptorium.llm.neighbours import nearest_neighbours
from scriptorium.llm.packing import pack_documents
from scriptorium.llm.quality import quality_scorer
from scriptorium.llm.segments import tokenizer_path
from scriptorium.llm.token_counts import with_token_counts
from scriptorium.llm.toxicity import toxicity_scorer
from scriptorium.llm.urls import judge_urls
from scriptorium.session import load_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 2048 tokens."""
    docs = load_table(spark, folder, "documents")
    return with_token_counts(docs, tokenizer_path(WORD_TOKENIZER)).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark, load_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents repeated so that large sources weigh less, in random order."""
    return mix_sources(spark, load_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document goes in sequences of 1024 tokens."""
    return pack_documents(spark, load_table(spark, folder, "documents"), tokenizer_path(BYTE_TOKENIZER))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    vectors = load_table(spark, folder, "embeddings")
    return nearest_neighbours(spark, vectors, vectors.where("vec_id % 100 = 0"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is blocked."""
    return judge_urls(spark, load_table(spark, folder, "pages"), URL_RULES)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page."""
    pages = load_table(spark, folder, "pages").select("page_id", "url", extract_main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned without those in held_out."""
    docs, outside = load_table(spark, folder, "documents"), held_out("doc_id", 4, 2)
    score = quality_scorer(docs, load_table(spark, folder, "labels"), outside)
    scored = docs.select("doc_id", outside.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document with the terms that speak for it, learned without those in held_out."""
    docs, outside = load_table(spark, folder, "documents"), held_out("doc_id", 5, 0)
    score = toxicity_scorer(docs, load_table(spark, folder, "labels"), outside)
    scored = docs.select("doc_id", outside.alias("held_out"), score("text").alias("found")).select("doc_id", "held_out", "found.*")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to find leaked items and their sources."""
    return search_documents(spark, load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names, by phrase or by a notice's wording."""
    docs = load_table(spark, folder, "documents")
    return docs.select("doc_id", license_scanner(docs)("text").alias("found")).select("doc_id", "found.*")
