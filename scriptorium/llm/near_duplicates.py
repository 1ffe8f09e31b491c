"""Near duplicates by Order MinHash, verified by banded alignment."""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.llm.components import connected_components
from scriptorium.llm.shingles import FACTORS, mix, shingle_hashes, text_words
from scriptorium.llm.tables import broadcast_if_small, keep_table

SIMILARITY = 0.8
SKETCHES = 16
MINIMA = 3
#: Groups of at most so many documents compare all of their likely pairs; larger ones are searched by rare shingles.
SMALL_GROUP = 64
#: Counters for shingles, by a hash; a power of two.
LOADS = 1 << 17
#: Groups in which the tasks' counters are added up, step by step.
ADDED_IN = (512, 16)
#: Documents that share a shingle are paired in blocks of about so many.
PAIR_BLOCK = 256
#: Share of equal first minima below which a pair isn't aligned: of pairs with half of their shingles equal, one in 500 has fewer than 3 of 16.
LEAST_ESTIMATE = 3 / SKETCHES
#: Ids of this many documents (8 bytes each) may be sent to every task.
BROADCAST_IDS = 500_000
SKETCH = T.StructType().add("keys", T.ArrayType(T.LongType())).add("least", T.ArrayType(T.IntegerType()))


def order_sketches(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Sketch keys, and the least value of each sketch.

    A sketch orders the occurrence-labelled shingles by a hash of its own, takes the least
    ``MINIMA`` and hashes them in text order: texts agree on a key if those shingles are
    common to both and stand in the same order. A text without words has no sketch.
    """
    shingles = shingle_hashes(text)
    n, keys, least = len(shingles), [], []
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    taken, step = min(MINIMA, n), max(1, (1 << 20) // n)
    seeds = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64))
    for i in range(0, SKETCHES, step):  # few sketches at once for very long texts
        seed = seeds[i:i + step, None]
        ranks = (shingles ^ seed) * (seed | np.uint64(1))
        first = np.argpartition(ranks, taken - 1, axis=1)[:, :taken]
        first.sort(axis=1)
        keys.append(mix((shingles[first] * FACTORS[:taken]).sum(axis=1, dtype=np.uint64) + seed[:, 0]))
        least.append(ranks.min(axis=1) >> np.uint64(32))
    return np.concatenate(keys).view(np.int64), np.concatenate(least).astype(np.uint32).view(np.int32)


@F.arrow_udf(SKETCH)
def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        found = [order_sketches(text) for text in texts.to_pylist()]
        ends = pa.array(np.cumsum([0, *(len(keys) for keys, _ in found)]), pa.int32())
        parts = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, kind), *column]), kind))
                 for column, kind in zip(zip(*found, strict=True) if found else ([], []), ("int64", "int32"), strict=True)]
        yield pa.StructArray.from_arrays(parts, ["keys", "least"])


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Words of two texts matched in order, as a share of all words of both.

    The result is exact from ``least`` on, and below ``least`` otherwise. Texts that don't have
    enough words in common at all are told apart by counting. The longest common sequence of
    the others is found in the band around the diagonal that an alignment of that similarity
    can't leave: word by word, ``ends`` keeps the least last place of a match of each length.
    """
    n, m = len(a), len(b)
    if not n or not m:
        return float(n == m)
    needed = least * (n + m) / (1 + least) - 1e-6
    known, codes = np.unique(np.concatenate([a, b]), return_inverse=True)
    counts = [np.bincount(part, minlength=len(known)) for part in (codes[:n], codes[n:])]
    common = int(np.minimum(*counts).sum())
    if common < needed:
        return common / (n + m - common)
    a, b, band = codes[:n], codes[n:], int(max(n, m) - needed)
    short = min(n, m)
    unlike = np.flatnonzero(a[:short] != b[:short])
    head = int(unlike[0]) if len(unlike) else short
    unlike = np.flatnonzero(a[::-1][:short - head] != b[::-1][:short - head])
    tail = int(unlike[0]) if len(unlike) else short - head
    places: dict[int, list[int]] = {}
    for j, code in enumerate(b[head:m - tail].tolist()):
        places.setdefault(code, []).append(j)
    ends: list[int] = []
    for i, code in enumerate(a[head:n - tail].tolist()):
        held = places.get(code, ())
        for j in reversed(held[bisect.bisect_left(held, i - band):bisect.bisect_right(held, i + band)]):
            at = bisect.bisect_left(ends, j)
            ends[at:at + 1] = [j]
    matched = head + len(ends) + tail
    return matched / (n + m - matched)


@F.arrow_udf(T.ArrayType(T.LongType()))
def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([shingle_hashes(text).view(np.int64) for text in texts.to_pylist()], pa.list_(pa.int64()))


@F.arrow_udf(T.DoubleType())
def text_similarity(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    last: tuple = (None, None)  # pairs of one leader often follow each other
    for texts, leaders in batches:
        out = []
        for text, leader in zip(texts.to_pylist(), leaders.to_pylist(), strict=True):
            if last[0] != leader or last[1] is None:
                last = (leader, text_words(leader))
            out.append(aligned_similarity(text_words(text), last[1]))
        yield pa.array(out, pa.float64())


def _same_share(a: Column, b: Column) -> Column:
    """Share of equal first minima, an estimate of the similarity."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return same / F.size(a)


def _led_pairs(members: DataFrame, sketches: DataFrame, score: DataFrame) -> DataFrame:
    """Each member beside the leader of its group: the document that shares most sketches with all others."""
    leaders = (members.join(score, "doc").groupBy("grp").agg(F.max(F.struct("score", (-F.col("doc")).alias("minus"))).alias("top"))
               .select("grp", (-F.col("top.minus")).alias("leader")))
    least = sketches.select("doc", "least")
    return (members.join(leaders, "grp").where("doc != leader").select("doc", "leader").distinct()
            .join(least, "doc").join(least.select(F.col("doc").alias("leader"), F.col("least").alias("other")), "leader")
            .where(_same_share(F.col("least"), F.col("other")) >= LEAST_ESTIMATE).select("doc", "leader"))


def _likely_pairs(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (doc, leader) within groups of bounded size that aren't linked yet and may be similar."""
    one = F.struct("doc", "part", "least")
    lists = members.join(sketches.select("doc", "least"), "doc").groupBy("grp").agg(F.collect_list(one).alias("all"))
    each = lists.select("all", F.explode("all").alias("one"))

    def likely(other: Column) -> Column:
        return ((other["doc"] < F.col("one.doc")) & (other["part"] != F.col("one.part"))
                & (_same_share(other["least"], F.col("one.least")) >= LEAST_ESTIMATE))

    partners = F.transform(F.filter("all", likely), lambda other: other["doc"])
    return each.select(F.col("one.doc").alias("doc"), F.explode(partners).alias("leader")).distinct()


def rarest_shingles(loads: np.ndarray):
    """A function of a text column: its number of shingles, and the first ``1 - SIMILARITY`` of them, rarest first.

    ``loads`` counts the shingles of all texts by a hash; the order is the same for all texts.
    """
    @F.arrow_udf(T.StructType().add("n", T.IntegerType()).add("first", T.ArrayType(T.LongType())))
    def rarest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [shingle_hashes(text) for text in texts.to_pylist()]
            taken = [len(x) - math.ceil(len(x) * SIMILARITY - 1e-6) + 1 if len(x) else 0 for x in found]
            first = [x[np.lexsort((x, loads[x % np.uint64(len(loads))]))[:k]].view(np.int64) for x, k in zip(found, taken, strict=True)]
            yield pa.StructArray.from_arrays([pa.array([len(x) for x in found], pa.int32()), pa.array(first, pa.list_(pa.int64()))], ["n", "first"])

    return rarest


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow over (task, text): the task's counters in one row."""
    loads, task = np.zeros(LOADS, np.int64), None
    for batch in batches:
        for text in batch.column("text").to_pylist():
            np.add.at(loads, (shingle_hashes(text) % np.uint64(LOADS)).astype(np.int64), 1)
        task = batch.column("task")[0].as_py() if batch.num_rows else task
    if task is not None:
        yield pa.RecordBatch.from_pydict({"task": pa.array([task], pa.int32()), "loads": pa.array([loads.tobytes()], pa.binary())})


def _add_loads(rows: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(loads.as_py(), np.int64) for loads in rows["loads"])
    return pa.table({"task": rows["task"][:1], "loads": pa.array([total.tobytes()], pa.binary())})


def shingle_loads(texts: DataFrame) -> np.ndarray:
    """How many shingles of all texts have each of ``LOADS`` hashes.

    Every task counts its own texts, and the counters are added up in two steps, so that no
    task meets those of all others and a few rows reach the driver.
    """
    kind = "task int, loads binary"
    counted = texts.select(F.spark_partition_id().alias("task"), "text").mapInArrow(_count_shingles, kind)
    for parts in ADDED_IN:
        counted = counted.groupBy(F.pmod("task", F.lit(parts))).applyInArrow(_add_loads, kind)
    return sum((np.frombuffer(row.loads, np.int64) for row in counted.collect()), np.zeros(LOADS, np.int64))


def _rare_shingle_pairs(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """Pairs (doc, leader) of ``texts`` (doc, part, text) in different parts: all whose shingles are similar, and few others.

    With the shingles of every text in one order, texts that have ``SIMILARITY`` of their shingles
    in common share one of the first ``1 - SIMILARITY`` of each. The first one they share also
    leaves enough shingles behind it in both. What is common to many texts comes last, so texts
    that only share a passage or a template are hardly ever paired, and only the first shingles
    leave the task that reads a text.
    """
    first = texts.select("doc", "part", rarest_shingles(shingle_loads(texts))("text").alias("s"))
    rare = keep_table(spark, first.select("doc", "part", F.col("s.n").alias("n"), F.posexplode("s.first").alias("place", "shingle"))
                      .select("doc", "part", (F.col("n") - F.col("place")).alias("rest"), "n", "shingle"), "rare-shingles")
    shared = rare.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("part").alias("one"), F.max("part").alias("other")).where("one < other")
    blocks = F.ceil(F.col("texts") / PAIR_BLOCK).cast("int")
    dealt = (rare.join(shared.select("shingle", blocks.alias("blocks")), "shingle").withColumn("block", F.pmod(F.xxhash64("doc"), "blocks").cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))  # each block meets each other one in a group of their own
    lists = (dealt.groupBy("shingle", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
             .agg(F.collect_list(F.struct("doc", "part", "rest", "n")).alias("all")))

    def partners(one: Column) -> Column:
        def similar(other: Column) -> Column:
            enough = F.least(one["rest"], other["rest"]) >= (one["n"] + other["n"]) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6
            return (other["doc"] < one["doc"]) & (other["part"] != one["part"]) & enough

        return F.transform(F.filter("all", similar), lambda other: F.struct(one["doc"].alias("doc"), other["doc"].alias("leader")))

    return lists.select(F.explode(F.flatten(F.transform("all", partners))).alias("pair")).select("pair.*").distinct()


def similar_pairs(spark: SparkSession, texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """Links (a, b) between different texts of at least ``SIMILARITY``, enough to connect all that are similar.

    ``texts`` (doc, text) and ``sketches`` (doc, keys, least) have one row for each text.
    Documents that share a sketch form a group. Its members are first compared with one
    leader, which links large groups of near copies without comparing them with each other.
    Where members stay apart, a group of up to ``SMALL_GROUP`` compares all of its likely
    pairs. The members of larger ones, such as unlike documents that share a passage, are
    compared wherever they share rare shingles, which finds every similar pair among them.
    """
    groups = sketches.select("doc", F.explode("keys").alias("grp"))
    members = keep_table(spark, groups.join(groups.groupBy("grp").agg(F.count("*").alias("n")).where("n > 1"), "grp"), "sketch-groups")
    score = keep_table(spark, members.groupBy("doc").agg(F.sum("n").alias("score")), "sketch-scores")
    held = keep_table(spark, texts.join(_ids(score), "doc", "left_semi"), "candidate-texts")

    def compare(pairs: DataFrame) -> DataFrame:
        compared = (pairs.join(held, "doc").join(held.select(F.col("doc").alias("leader"), F.col("text").alias("leader_text")), "leader")
                    .select("doc", "leader", text_similarity("text", "leader_text").alias("similarity")))
        return keep_table(spark, compared.where(F.col("similarity") >= SIMILARITY).select(F.col("doc").alias("a"), F.col("leader").alias("b")), "similar-texts")

    led = compare(_led_pairs(members, sketches, score))
    parts = connected_components(spark, led).select(F.col("node").alias("doc"), "component")
    placed = members.join(parts, "doc", "left").select("grp", "n", "doc", F.coalesce("component", "doc").alias("part"))
    apart = placed.groupBy("grp").agg(F.min("part").alias("one"), F.max("part").alias("other")).where("one < other").select("grp")
    placed = keep_table(spark, placed.join(apart, "grp"), "groups-apart")
    large = placed.where(F.col("n") > SMALL_GROUP).select("doc", "part").distinct()
    pairs = _likely_pairs(placed.where((F.col("n") > 2) & (F.col("n") <= SMALL_GROUP)), sketches)  # a pair is done when one has led
    return led.unionByName(compare(pairs.unionByName(_rare_shingle_pairs(spark, held.join(large, "doc"))).distinct()))


def _ids(table: DataFrame) -> DataFrame:
    return broadcast_if_small(table.select("doc"), BROADCAST_IDS)


def near_duplicate_classes(spark: SparkSession, docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Rows (doc_id, class_id), one for each row of ``docs``: texts that are copies or near copies.

    Two texts are near copies if at least ``SIMILARITY`` of their words match in the same
    order; candidates share a sketch of their five-word shingles. A class holds everything linked in this way, and its id is its
    least doc_id. Equal texts are one class, whatever their length, and null counts as
    empty. Rows that repeat a doc_id get the class of its least text hash. Rows without a
    doc_id get a null class.
    """
    hashed = keep_table(spark, docs.select(F.col(key).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
                        .select("doc", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"), sketch("text").alias("s"))
                        .select("doc", "h1", "h2", "s.*"), "sketches")
    known = hashed.where("doc is not null").groupBy("doc").agg(F.min(F.struct("h1", "h2")).alias("h")).select("doc", "h.*")
    copies = known.groupBy("h1", "h2").agg(F.min("doc").alias("first"))
    member = keep_table(spark, known.join(copies, ["h1", "h2"]).select("doc", "first", "h1", "h2"), "copies")
    firsts = member.where("doc = first").select("doc", "h1", "h2")
    sketches = keep_table(spark, hashed.join(firsts, ["doc", "h1", "h2"]).dropDuplicates(["doc"]).select("doc", "keys", "least"), "text-sketches")
    whole = docs.select(F.col(key).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    parts = connected_components(spark, similar_pairs(spark, whole, sketches))
    classes = member.join(parts, member["first"] == parts["node"], "left").select("doc", F.coalesce("component", "first").alias("class_id"))
    return hashed.select("doc").join(classes, "doc", "left").select(F.col("doc").alias("doc_id"), "class_id")
