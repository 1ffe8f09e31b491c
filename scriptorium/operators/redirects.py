"""Redirects followed to the address where they end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.session import stored_table


def resolve_redirects(spark: SparkSession, redirects: DataFrame) -> DataFrame:
    """(source, final_url, hops, status) for each distinct source of ``redirects`` (redirect_id, source, target).

    A source leads to the target of its latest row. status is 'ok', or 'loop' where the way never
    ends; final_url and hops are null then. Rows without a source or target are left out.

    Every turn doubles the steps taken, so a way of a thousand steps needs ten joins. Only ways
    that go on are joined again. Ways have no gaps in length: when a turn ends none,
    no longer one can end either, and all that are left are loops.
    """
    last = redirects.where("source is not null and target is not null").groupBy("source").agg(F.max_by("target", "redirect_id").alias("at"))
    ways = stored_table(spark, last.select("source", "at", F.lit(1).cast("long").alias("hops"), F.lit(True).alias("goes_on")), "redirects")
    before, left = None, ways.count()
    while left and left != before:
        onward = ways.select(F.col("source").alias("at"), F.col("at").alias("next_at"), F.col("hops").alias("next_hops"), F.col("goes_on").alias("next_goes_on"))
        moved = ways.where("goes_on").join(onward, "at", "left").select(
            "source", F.coalesce("next_at", "at").alias("at"), (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
            F.coalesce("next_goes_on", F.lit(False)).alias("goes_on"))
        ways = stored_table(spark, ways.where("not goes_on").unionByName(moved), "redirects")
        before, left = left, ways.where("goes_on").count()
    ended = ~F.col("goes_on")
    return ways.select("source", F.when(ended, F.col("at")).alias("final_url"), F.when(ended, F.col("hops")).alias("hops"),
                       F.when(ended, F.lit("ok")).otherwise(F.lit("loop")).alias("status"))
