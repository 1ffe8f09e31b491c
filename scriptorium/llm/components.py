"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.llm.tables import keep_table


def _towards_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the least node among them and itself.

    ``edges`` has distinct pairs a > b. With ``larger_only`` each node moves its larger
    neighbours (a large star), else its smaller ones (a small star).
    """
    if larger_only:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        moved = edges.select(F.col("b").alias("a"), F.col("a").alias("other")).join(least, "a")
        return moved.select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a")
    kept = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")
    return kept.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (a, b); a component is its least node.

    Alternates large and small stars until every node is linked to its component's least
    node alone. Each round groups and joins the links by node, so no component is gathered
    in one task, and writes them to the shared checkpoint folder. Links with a null end
    are left out; a link of a node with itself, repeated and reversed links do no harm.
    """
    given = links.where("a is not null and b is not null")
    edges = keep_table(spark, given.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .where("a > b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = keep_table(spark, _towards_least(_towards_least(edges, True), False), "stars")
    nodes = given.select(F.explode(F.array("a", "b")).alias("a")).distinct()
    return nodes.join(edges, "a", "left").select(F.col("a").alias("node"), F.coalesce("b", "a").alias("component"))
