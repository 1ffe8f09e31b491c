"""Write jobs: the queries with the outputs a data team keeps.

Each job reads the raw tables of ``base``, runs the query and writes its results to the
folders it is given; it returns the number of records written (or found), counted
while writing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from scriptorium.operators import answers as ans
from scriptorium.operators import curate, dataset
from scriptorium.operators import records as rec
from scriptorium.plans import answers, documents, epub, records
from scriptorium.schemas import QA_RECORD
from scriptorium.session import load_table, stored_table, utc_now
from scriptorium.sinks.jsonl import export_markdown, write_jsonl, write_snapshot
from scriptorium.sources.files import path_exists


def _append_new(rows: DataFrame, path: str) -> None:
    """Append the rows that the JSON lines at ``path`` don't hold yet, so a rerun adds none."""
    if path_exists(rows.sparkSession, path):
        rows = rows.exceptAll(rows.sparkSession.read.schema(rows.schema).json(path))
    rows.write.mode("append").json(path)


def import_sheet(spark: SparkSession, base: str, dataset: str, run_ts: _dt.datetime | None = None) -> int:
    """Check the columns, import the sheet rows and append them to the dataset folder."""
    rec.require_columns(load_table(spark, base, "sheet_rows"))
    return write_jsonl(records.import_sheet_records(spark, base, run_ts).drop("row_id"), dataset, "append")


def qa_dataset(spark: SparkSession, base: str, dataset: str, rejects: str,
               run_ts: _dt.datetime | None = None) -> int:
    """Assemble QA records, write rejected pairs, append only ids not yet in the dataset.

    The existing ids are read with the record schema and anti-joined on ``id``, so a
    rerun over the same answers appends nothing.
    """
    recs = answers.qa_records(spark, base, run_ts or utc_now())
    _append_new(answers.qa_rejects(spark, base), rejects)
    existing = spark.read.schema(QA_RECORD).json(dataset) if path_exists(spark, dataset) else None
    return write_jsonl(ans.new_records_only(recs, existing), dataset, "append")


def append_records(spark: SparkSession, base: str, dataset: str, run_ts: _dt.datetime | None = None) -> int:
    """Append imported sheet records and accepted entry lines to one dataset folder."""
    rec.require_columns(load_table(spark, base, "sheet_rows"))
    return write_jsonl(records.append_records(spark, base, run_ts), dataset, "append")


def generated_dataset(spark: SparkSession, base: str, answer_table: str, dataset: str,
                      generator=ans.extractive_generator, run_ts: _dt.datetime | None = None) -> int:
    """Call the model once for each token window, store its answers, and append their QA records.

    The answers, with usage and the text of failed calls, are written to the new folder
    ``answer_table`` first; records are made from there, so no later step calls the model.
    """
    answers.generate_answers(spark, base, generator).write.parquet(answer_table)
    stored = spark.read.parquet(answer_table)
    return write_jsonl(answers.records_of_generated(spark, base, stored, run_ts), dataset, "append")


def metadata_catalog(spark: SparkSession, base: str, folder: str, run_ts: _dt.datetime | None = None) -> int:
    """Overwrite the metadata JSON lines with one line per document file; returns files found."""
    return write_jsonl(documents.pdf_metadata_catalog(spark, base, run_ts), folder, "overwrite")


def curated_snapshot(spark: SparkSession, base: str, snapshot: str) -> None:
    """Write the edited dataset as a new snapshot folder (never over an existing one)."""
    write_snapshot(records.curate_qa_edits(spark, base), snapshot)


def reviewed_snapshot(spark: SparkSession, base: str, snapshot: str) -> None:
    """Write the whole dataset with its reviewed and new records as a new snapshot folder."""
    write_snapshot(records.upsert_edits(spark, base), snapshot)


def licensed_snapshot(spark: SparkSession, base: str, snapshot: str) -> None:
    """Write the dataset with completed licenses and sources as a new snapshot folder."""
    write_snapshot(records.fill_unknown_licenses(spark, base), snapshot)


def refreshed_snapshot(spark: SparkSession, base: str, snapshot: str, answer_table: str, generator=ans.whole_window_generator,
                       run_ts: _dt.datetime | None = None) -> None:
    """Write the dataset with the records of changed documents made anew; the answers go to the new folder ``answer_table``."""
    write_snapshot(answers.refresh_changed_documents(spark, base, generator, run_ts, answer_table), snapshot)


def review_table(edits: DataFrame, table: str, new_table: str, buckets: int = 200, folder: str | None = None) -> None:
    """Write the dataset ``table`` with ``edits`` applied as ``new_table``, stored in buckets of qa_id.

    Once a table is stored in buckets, the next review joins it without a shuffle; only the edits move.
    """
    spark = edits.sparkSession
    out = curate.upsert_edits(spark.table(table), edits).write.bucketBy(buckets, "qa_id").sortBy("qa_id")
    (out.option("path", folder) if folder else out).saveAsTable(new_table)


def release(spark: SparkSession, base: str, folder: str, run_ts: _dt.datetime | None = None) -> int:
    """Write the training dataset to the new folder ``folder``, one subfolder of JSON lines for each split; returns its number of records."""
    seen = Observation("released")
    out = records.release_dataset(spark, base, run_ts).observe(seen, F.count(F.lit(1)).alias("n"))
    out.write.partitionBy("split").option("ignoreNullFields", "true").json(folder)
    return int(seen.get["n"])


def dataset_splits(spark: SparkSession, base: str, folder: str) -> None:
    """Write train, valid and test as folders ``split=<name>`` of JSON lines."""
    out = dataset.split_dataset(load_table(spark, base, "qa_records")).drop("bucket")
    out.write.mode("overwrite").partitionBy("split").option("ignoreNullFields", "true").json(folder)


def markdown_store(spark: SparkSession, base: str, table: str, export: str, rejects: str) -> int:
    """Write the Markdown table (Parquet, by format), export one file per document and
    format, and write undecodable rich-text files and broken e-books to rejects."""
    docs = documents.store_markdown(spark, base).unionByName(
        epub.epub_to_markdown(spark, base).select("doc_key", "source_format", "markdown",
                                                  F.length("markdown").cast("long").alias("n_chars")))
    docs.write.mode("overwrite").partitionBy("source_format").parquet(table)
    stored = spark.read.parquet(table)
    n = export_markdown(stored, export).count()
    for kind, rows in (("rtf", documents.rtf_rejects), ("md", documents.markdown_rejects), ("epub", epub.epub_rejects)):
        _append_new(rows(spark, base), f"{rejects}/{kind}")
    return n


def delivered_rich_text(spark: SparkSession, base: str, table: str, rejects: str) -> None:
    """Add the Markdown of delivered rich-text files to ``table``; files that can't be decoded go to ``rejects``."""
    texts = documents.rtf_files_to_markdown(spark, base).select("doc_key", F.lit("rtf").alias("source_format"), "markdown", F.length("markdown").cast("long").alias("n_chars"))
    texts.write.mode("append").partitionBy("source_format").parquet(table)
    broken = documents.delivered_rtf(spark, base).where("source is null")
    _append_new(broken.select("path", F.lit("not rich text in valid UTF-8").alias("error")), rejects)


def delivered_books(spark: SparkSession, base: str, items: str, rejects: str) -> None:
    """Write the documents of delivered e-book archives to the new folder ``items``; broken books go to ``rejects``. Each archive is opened once."""
    found = stored_table(spark, epub.opened_archives(spark, base), "books")
    found.where("error is null").drop("error").write.parquet(items)
    _append_new(found.where("error is not null").select("path", "error"), rejects)
