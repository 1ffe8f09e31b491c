"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.session import run_folder

#: A table of at most this many narrow rows may be sent to every task.
BROADCAST_ROWS = 100_000


def write_table(spark: SparkSession, df: DataFrame, tag: str) -> str:
    """Write ``df`` to a new folder below the shared checkpoint folder; returns that folder."""
    path = run_folder(spark, tag)
    df.write.parquet(path)
    return path


def keep_table(spark: SparkSession, df: DataFrame, tag: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs no more than reading the files again.
    """
    return spark.read.schema(df.schema).parquet(write_table(spark, df, tag))


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table``, marked for broadcast if it has at most ``rows`` rows; else it is joined by shuffle."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table
