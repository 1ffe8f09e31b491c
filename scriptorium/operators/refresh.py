"""QA records of changed documents, made anew from the current files."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.markdown import clean_markdown
from scriptorium.functions.text import decode_strict, file_name
from scriptorium.operators import answers as ans
from scriptorium.operators.dataset import current_files, stale_files
from scriptorium.operators.windows import sliding_windows, word_tokens
from scriptorium.session import run_folder, stored_table


def ask_again(spark: SparkSession, texts: DataFrame, generator: ans.Generator, folder: str) -> DataFrame:
    """Call ``generator`` once for each window of ``texts`` (path, md5, text); the answers are kept in the new folder ``folder``."""
    tokens = texts.select(F.struct("path", "md5").alias("file"), word_tokens(clean_markdown("text")).alias("tokens"))
    windows = sliding_windows(tokens, key="file").select("file.path", "file.md5", "window_idx", "window_text")
    named = windows.withColumn("window_id", F.concat_ws(":", "path", F.col("window_idx").cast("string")))
    ans.generate_answers(named, generator, keep=("path", "md5", "window_idx")).write.parquet(folder)
    return spark.read.parquet(folder)


def refresh_changed(spark: SparkSession, records: DataFrame, files: DataFrame, meta: DataFrame, generator: ans.Generator,
                    run_ts: _dt.datetime, folder: str | None = None) -> DataFrame:
    """The whole dataset ``records`` with the records of changed Markdown files replaced by new ones.

    Records of unchanged and missing files stay as they are, repeated rows included; so do those of
    files that aren't valid UTF-8, and of files for which any call of ``generator`` failed. A new
    record whose id a remaining one has is left out. All answers, with usage and errors, are
    kept in ``folder``, a new one by default.
    """
    changed = stale_files(records, files).where("status = 'changed'").select("file_path", F.col("file_hash_md5").alias("old_md5"))
    changed = stored_table(spark, changed, "changed-files")
    current = current_files(files.where(F.col("path").endswith(".md"))).select("path", F.md5("content").alias("md5"), decode_strict("content").alias("text"))
    texts = current.where("text is not null").join(changed.select(F.col("file_path").alias("path")), "path", "left_semi")
    answers = ask_again(spark, texts, generator, folder or run_folder(spark, "answers"))
    failed = answers.where("error is not null").select("path")
    done = texts.select("path").join(failed, "path", "left_anti")
    replaced = stored_table(spark, changed.withColumnRenamed("file_path", "path").join(done, "path", "left_semi"), "replaced-files")

    outdated = (F.col("file_path") == F.col("path")) & F.col("file_hash_md5").eqNullSafe(F.col("old_md5"))
    kept = records.join(replaced, outdated, "left_anti")
    given = answers.join(failed, "path", "left_anti").select(
        F.lit(0).cast("long").alias("answer_id"), F.regexp_replace(file_name("path"), r"\.md$", "").alias("doc_key"), "window_idx", "content",
        F.col("path").alias("file_path"), "md5")
    new = ans.records_of_pairs(ans.exploded_pairs(given, "file_path", "md5"), meta, run_ts).withColumnRenamed("id", "qa_id")
    return kept.unionByName(ans.new_records_only(new, kept, "qa_id"), allowMissingColumns=True)
