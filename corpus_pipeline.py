"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, folder) and returns a table: the documents it keeps, with
their columns, or the packed pieces at the end. ``folder`` holds documents and labels to
learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.llm.mixing import mix_sources
from scriptorium.llm.near_duplicates import near_duplicate_classes
from scriptorium.llm.packing import pack_documents
from scriptorium.llm.quality import quality_scorer
from scriptorium.llm.queries import BYTE_TOKENIZER
from scriptorium.llm.segments import tokenizer_path
from scriptorium.llm.tables import keep_table
from scriptorium.llm.toxicity import toxicity_scorer
from scriptorium.session import load_table

#: Documents below this quality, or from this toxicity on, are rejected. A quality near 0.5 says
#: nothing: the document has no text, or the labels lack good or bad ones. Such documents stay.
LEAST_QUALITY = 0.3
MOST_TOXICITY = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the line classifier finds good; one without text stays."""
    score = quality_scorer(load_table(spark, folder, "documents"), load_table(spark, folder, "labels"), F.lit(False))
    return docs.where(score("text") >= LEAST_QUALITY)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose nearest labelled examples are not toxic; one without text stays."""
    score = toxicity_scorer(load_table(spark, folder, "documents"), load_table(spark, folder, "labels"), F.lit(False))
    return docs.where(score("text")["score"] < MOST_TOXICITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of copies and near copies: the one with the least doc_id.

    Documents are judged by their text alone, so different texts under one doc_id are told
    apart, and copies without a doc_id are found. One with a doc_id is kept before one without.
    """
    text, order = F.coalesce("text", F.lit("")), F.struct(F.col("doc_id").isNull(), "doc_id")
    copies = docs.groupBy(F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2")).agg(F.min_by(F.struct(*docs.columns), order).alias("row"))
    texts = keep_table(spark, copies.select(F.monotonically_increasing_id().alias("text_id"), "row"), "texts")
    named = texts.select("text_id", "row.doc_id", "row.text")
    classes = near_duplicate_classes(spark, named, key="text_id").withColumnRenamed("doc_id", "text_id")
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_id"))
    kept = named.select("text_id", "doc_id").join(classes, "text_id").groupBy("class_id").agg(least.alias("least")).select("least.text_id")
    return texts.join(kept, "text_id", "left_semi").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated to the sources' target shares, in random order; one without text counts as one character."""
    return mix_sources(spark, docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents with their places in sequences of 1024 tokens; one without text is its end token."""
    return pack_documents(spark, docs, tokenizer_path(BYTE_TOKENIZER))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each one's result is written and read again."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep_table(spark, stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
