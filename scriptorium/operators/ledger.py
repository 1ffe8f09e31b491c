"""A ledger of model answers, so that a stopped or repeated run asks the model only for what is missing.

The ledger is a folder with one row per call, in the columns of a table of stored answers and
with the error of a failed call. Every step of a run adds its answers at once, so a run that
is stopped loses the calls of one step at most.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.operators import answers as ans
from scriptorium.session import stored_table
from scriptorium.sources.files import path_exists

WINDOWS_PER_STEP = 50_000
FORMAT = "md"
USAGE = T.StructType([T.StructField(c, T.IntegerType()) for c in ("prompt_tokens", "completion_tokens", "total_tokens")])
LEDGER = T.StructType([
    T.StructField("answer_id", T.LongType()), T.StructField("doc_key", T.StringType()), T.StructField("source_format", T.StringType()),
    T.StructField("window_idx", T.IntegerType()), T.StructField("content", T.StringType()), T.StructField("usage", USAGE),
    T.StructField("received_at", T.TimestampType()), T.StructField("error", T.StringType()),
])


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """All answers of the ledger; a ledger that isn't there yet has none."""
    return spark.read.schema(LEDGER).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], LEDGER)


def open_windows(windows: DataFrame, answers: DataFrame) -> DataFrame:
    """Windows (doc_key, window_idx, window_text) whose latest answer gives no QA record, or that have none.

    ``last_at`` is when that answer was received, so that a new one can count as later.
    """
    judged = ans.with_payload(ans.latest_answers(answers.where(F.col("source_format") == FORMAT)))
    last = judged.select("doc_key", "window_idx", F.col("received_at").alias("last_at"), (ans.record_count() > 0).alias("usable"))
    found = windows.select("doc_key", "window_idx", "window_text").join(last, ["doc_key", "window_idx"], "left")
    return found.where(~F.coalesce("usable", F.lit(False))).drop("usable")


def answer_missing(spark: SparkSession, windows: DataFrame, answers: DataFrame, ledger: str, generator: ans.Generator,
                   run_ts: _dt.datetime, per_step: int = WINDOWS_PER_STEP) -> int:
    """Call ``generator`` once for each window without a usable answer; returns the number of calls.

    Answers are looked up in ``answers`` and in the folder ``ledger``, which new ones are added
    to, failed calls with their error. The next run takes those up again.
    """
    known = answers.select("answer_id", "doc_key", "source_format", "window_idx", "content", "received_at")
    known = known.unionByName(read_ledger(spark, ledger).select(known.columns))
    todo = stored_table(spark, open_windows(windows, known), "open-windows")
    calls = todo.count()
    steps = -(-calls // per_step)
    place = F.pmod(F.xxhash64("doc_key", "window_idx"), F.lit(max(1, steps)))
    todo = stored_table(spark, todo.withColumn("step", place.cast("int")), "steps", "step") if steps > 1 else todo.withColumn("step", F.lit(0))
    for step in range(steps):
        part = todo.where(F.col("step") == step).withColumn("window_id", F.concat_ws(":", "doc_key", F.col("window_idx").cast("string")))
        given = ans.generate_answers(part, generator, keep=("doc_key", "window_idx", "last_at"))
        now = F.lit(run_ts).cast("timestamp")
        received = F.greatest(now, F.col("last_at") + F.expr("interval 1 microsecond"))  # skips null
        given.select(F.xxhash64("doc_key", "window_idx", received).alias("answer_id"), "doc_key", F.lit(FORMAT).alias("source_format"),
                     F.col("window_idx").cast("int").alias("window_idx"), "content", F.col("usage").cast(USAGE).alias("usage"),
                     received.alias("received_at"), "error").write.mode("append").parquet(ledger)
    return calls
