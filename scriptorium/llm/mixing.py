"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.llm.tables import broadcast_if_small, keep_table

SEED = 20_011
#: Steps of a Poisson distribution beyond its mean, in standard deviations and at least.
TAIL_DEVIATIONS, TAIL_STEPS = 10, 30


def unit_hash(seed: int, *columns: str | Column) -> Column:
    """A number above 0 and below 1 that depends on the seed and the columns alone."""
    return (F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def poisson_steps(mean: Column) -> Column:
    """P(count <= k) of a Poisson distribution for k = 0, 1, ..., up to where it is 1 in double precision."""
    last = F.ceil(mean + TAIL_DEVIATIONS * F.sqrt(mean)) + TAIL_STEPS
    start = F.struct((-mean).alias("log_p"), F.array(F.exp(-mean)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(mean / k)
        step = F.element_at(state["steps"], -1) + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), F.concat(state["steps"], F.array(step)).alias("steps"))

    steps = F.aggregate(F.sequence(F.lit(1), last.cast("int")), start, add, lambda state: state["steps"])
    return F.when(mean > 0, steps).otherwise(F.array(F.lit(1.0)))


def repetition_rates(spark: SparkSession, docs: DataFrame, weights: dict[str, float] | None, flatten: float,
                     text: str, source: str) -> DataFrame:
    """For each source the mean number of copies of its documents that gives it its share.

    Shares are those of ``weights`` (sources it leaves out get none), else the sources'
    sizes in characters to the power ``flatten``. The mix is as large as the input.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.coalesce(F.length(text), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(flatten))
    else:
        pairs = [F.lit(x) for name, w in weights.items() for x in (name, float(w))]
        weight = F.coalesce(F.element_at(F.create_map(*pairs), F.col("source")), F.lit(0.0)) if pairs else F.lit(0.0)
    sizes = keep_table(spark, sizes.withColumn("weight", weight), "source-sizes")
    total = sizes.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    scale = total["size"] / total["weight"] if total["weight"] else 0.0
    return sizes.select("source", (F.col("weight") / F.col("size") * scale).alias("rate"))


def mix_sources(spark: SparkSession, docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.5,
                seed: int = SEED, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """Repeat each document so that the sources reach their target shares, in random order.

    The number of copies of a document is drawn from a Poisson distribution whose mean is
    its source's repetition rate, by inverting it at a hash of the seed and the document,
    so a run that is repeated, in part or whole, draws the same. Rows come out dealt to
    partitions and sorted by ``mix_order``, a hash of document and copy; ``mix_copy``
    counts copies from 0. All other columns of ``docs`` are kept; columns of these two names are
    replaced.

    A null source is a source of its own; weights given by name leave it out. A null text
    counts as empty. Repeated rows get the same number of copies each; rows without a key
    are told apart by their text. No documents give no rows.
    """
    rates = repetition_rates(spark, docs, weights, flatten, text, source)
    steps = rates.select("source", poisson_steps(F.col("rate")).alias("steps"))
    name = F.coalesce(F.col(key).cast("string"), F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    kept = [c for c in docs.columns if c not in ("mix_copy", "mix_order")]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(source).alias("name"), unit_hash(seed, name).alias("draw"), name.alias("hashed"))
    drawn = rows.join(broadcast_if_small(steps), F.col("name").eqNullSafe(F.col("source")))
    copies = F.size(F.filter("steps", lambda step: step <= F.col("draw")))
    copied = drawn.select("row", "hashed", F.explode(F.slice(F.sequence(F.lit(0), copies), F.lit(1), copies)).alias("mix_copy"))
    return (copied.select("row.*", "mix_copy", F.xxhash64(F.lit(seed + 1), "hashed", "mix_copy").alias("mix_order"))
            .repartition("mix_order").sortWithinPartitions("mix_order", "mix_copy"))
