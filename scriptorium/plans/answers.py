"""Named queries over model answers and the QA records built from them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.operators import answers as ans
from scriptorium.operators import windows
from scriptorium.operators.ledger import answer_missing, read_ledger
from scriptorium.operators.refresh import refresh_changed
from scriptorium.plans.documents import clean_markdown, tokenized_docs
from scriptorium.schemas import QA_RECORD
from scriptorium.session import load_table, run_folder, stored_table, utc_now
from scriptorium.sinks.jsonl import read_jsonl, write_jsonl
from scriptorium.sources.files import path_exists


def parse_answers(spark: SparkSession, base: str) -> DataFrame:
    return ans.parse_answers(load_table(spark, base, "answers"))


def qa_rejects(spark: SparkSession, base: str) -> DataFrame:
    return ans.qa_rejects(load_table(spark, base, "answers"))


def record_ids(spark: SparkSession, base: str) -> DataFrame:
    return ans.record_ids(load_table(spark, base, "answers"))


def token_usage(spark: SparkSession, base: str) -> DataFrame:
    return ans.token_usage(load_table(spark, base, "answers"))


def qa_records(spark: SparkSession, base: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    return ans.assemble_qa_records(load_table(spark, base, "answers"), load_table(spark, base, "source_files"),
                                   load_table(spark, base, "pdf_meta"), run_ts or utc_now())


def answers_from_conversations(spark: SparkSession, base: str) -> DataFrame:
    return ans.answers_from_conversations(load_table(spark, base, "conversations"))


def window_answer_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per cleaned document: windows with a usable answer, a rejected answer, none;
    answers for windows that do not exist; records produced.

    Window counts come from the token count alone (no window rows are built); answers
    are reduced to one row per (document, window) before the join with the documents.
    """
    docs = windows.windows_per_doc(tokenized_docs(spark, base)).select("doc_key", "n_windows")
    a = ans.with_payload(ans.latest_answers(load_table(spark, base, "answers").where(F.col("source_format") == "md")))
    per_window = a.select("doc_key", "window_idx", ans.record_count().alias("n_rec"))
    j = docs.join(per_window, "doc_key", "left")
    inside = (F.col("window_idx") >= 0) & (F.col("window_idx") < F.col("n_windows"))
    agg = j.groupBy("doc_key", "n_windows").agg(
        F.count(F.when(inside & (F.col("n_rec") > 0), 1)).alias("answered"),
        F.count(F.when(inside & (F.col("n_rec") == 0), 1)).alias("rejected"),
        F.countDistinct(F.when((F.col("n_rec") > 0) & ~inside, F.col("window_idx"))).alias("orphan_answers"),
        F.coalesce(F.sum("n_rec"), F.lit(0)).alias("records"))
    return agg.select("doc_key", F.col("n_windows").cast("long").alias("windows"),
                      F.col("answered").cast("long"), F.col("rejected").cast("long"),
                      (F.col("n_windows") - F.col("answered") - F.col("rejected")).cast("long").alias("missing"),
                      F.col("orphan_answers").cast("long"), F.col("records").cast("long"))


def generate_answers(spark: SparkSession, base: str, generator=ans.extractive_generator,
                     window: int = windows.WINDOW, stride: int = windows.STRIDE) -> DataFrame:
    """Answers for every token window of the cleaned Markdown documents.

    ``generator`` is the caller's model call; the default is an offline extractive
    stand-in so the chain runs without a model server. The answers are stored, so reading
    the result again calls nothing.
    """
    w = windows.sliding_windows(tokenized_docs(spark, base), window=window, stride=stride)
    w = w.select(F.concat_ws(":", "doc_key", F.col("window_idx").cast("string")).alias("window_id"),
                 "doc_key", "window_idx", "window_text")
    return stored_table(spark, ans.generate_answers(w, generator, keep=("doc_key", "window_idx")), "answers")


def generate_missing_answers(spark: SparkSession, base: str, generator=ans.whole_window_generator, ledger: str | None = None,
                             dataset: str | None = None, run_ts: _dt.datetime | None = None) -> DataFrame:
    """QA records of windows that had no usable answer, as this run appends them to ``dataset``.

    The model is called only for windows without a usable answer in the stored answers or in the
    folder ``ledger``, which keeps all new ones. Records of the ledger that ``dataset`` (a folder of JSON
    lines) doesn't hold yet are appended, also those of a run that was stopped before. A
    second run calls the model for no window and appends nothing. Both folders are new ones
    by default.
    """
    run_ts, ledger, dataset = run_ts or utc_now(), ledger or run_folder(spark, "ledger"), dataset or run_folder(spark, "qa-dataset")
    answer_missing(spark, windows.sliding_windows(tokenized_docs(spark, base)), load_table(spark, base, "answers"), ledger, generator, run_ts)
    found = ans.assemble_qa_records(read_ledger(spark, ledger), load_table(spark, base, "source_files"), load_table(spark, base, "pdf_meta"), run_ts)
    existing = read_jsonl(spark, dataset, QA_RECORD) if path_exists(spark, dataset) else None
    new = stored_table(spark, ans.new_records_only(found, existing), "new-records")
    write_jsonl(new, dataset, "append")
    return new


def refresh_changed_documents(spark: SparkSession, base: str, generator=ans.whole_window_generator, run_ts: _dt.datetime | None = None,
                              folder: str | None = None) -> DataFrame:
    """The QA dataset with the records of changed documents made anew; all answers are kept in the new folder ``folder``."""
    tables = [load_table(spark, base, name) for name in ("qa_records", "source_files", "pdf_meta")]
    return refresh_changed(spark, *tables, generator, run_ts or utc_now(), folder)


def documents_to_qa_records(spark: SparkSession, base: str, generator=ans.extractive_generator,
                            run_ts: _dt.datetime | None = None) -> DataFrame:
    """Cleaned documents → token windows → generated answers → enriched QA records."""
    return records_of_generated(spark, base, generate_answers(spark, base, generator), run_ts)


def records_of_generated(spark: SparkSession, base: str, generated: DataFrame,
                         run_ts: _dt.datetime | None = None) -> DataFrame:
    """Enriched QA records of the answers that :func:`generate_answers` gave."""
    answers = generated.select(F.monotonically_increasing_id().alias("answer_id"), "doc_key",
                       F.lit("md").alias("source_format"), F.col("window_idx").cast("int"), "content", "usage",
                       F.lit(None).cast("timestamp").alias("received_at"))
    return ans.assemble_qa_records(answers, load_table(spark, base, "source_files"),
                                   load_table(spark, base, "pdf_meta"), run_ts or utc_now(), latest_only=False)


__all__ = ["parse_answers", "qa_rejects", "record_ids", "token_usage", "qa_records",
           "answers_from_conversations", "window_answer_coverage", "generate_answers",
           "documents_to_qa_records", "generate_missing_answers", "refresh_changed_documents", "clean_markdown"]


# ---------------------------------------------------------------- reference SQL
# DuckDB statement over the raw answers table that states what ``token_usage`` returns.

TOKEN_USAGE_SQL = """
SELECT doc_key, count(*) AS n_answers, count(*) FILTER (WHERE usage IS NULL) AS n_without_usage,
       CAST(sum(usage.prompt_tokens) AS BIGINT) AS prompt_tokens,
       CAST(sum(usage.completion_tokens) AS BIGINT) AS completion_tokens,
       CAST(sum(usage.total_tokens) AS BIGINT) AS total_tokens
FROM answers GROUP BY doc_key"""
