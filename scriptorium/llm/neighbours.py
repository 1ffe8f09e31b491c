"""Approximate nearest vectors by multiprobe p-stable hashing."""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.llm.tables import broadcast_if_small, keep_table

TABLES = 4
HASHES = 6
#: Width of a hash cell, in mean distances of a vector's component from 0 times the root of its size.
WIDTH = 2.5
PROBES = 24
BLOCK_ROWS = 20_000
#: Pairs of a query and a vector compared at once, and those of them whose exact distance is worked out at once.
PAIRS, EXACT_ROWS = 500_000, 5_000


def probe_order(before: np.ndarray, width: float, probes: int) -> np.ndarray:
    """Steps (-1, 0 or 1 for each hash) to the cells to visit, likeliest first.

    ``before`` holds the query's distances from the lower ends of its cells. A step costs
    the squared distance to the border it crosses; sets of steps come out in order of
    their cost, made from cheaper ones by shifting or adding the last step.
    """
    hashes = len(before)
    steps = sorted([(d * d, i, -1) for i, d in enumerate(before)] + [((width - d) ** 2, i, 1) for i, d in enumerate(before)])
    found, heap = [()], [(steps[0][0], (0,))]
    while heap and len(found) < probes:
        cost, chosen = heapq.heappop(heap)
        if len({steps[i][1] for i in chosen}) == len(chosen):  # never both ways on one hash
            found.append(chosen)
        last = chosen[-1]
        if last + 1 < len(steps):
            heapq.heappush(heap, (cost - steps[last][0] + steps[last + 1][0], (*chosen[:-1], last + 1)))
            heapq.heappush(heap, (cost + steps[last + 1][0], (*chosen, last + 1)))
    out = np.zeros((len(found), hashes), np.int64)
    for row, chosen in zip(out, found, strict=True):
        for i in chosen:
            row[steps[i][1]] = steps[i][2]
    return out


def _buckets(cells: np.ndarray, table: int, size: int) -> np.ndarray:
    """One number for each row of hash cells, told apart by table and vector size."""
    out = np.full(len(cells), table * 1_000_003 + size, np.uint64)
    for column in cells.astype(np.uint64).T:
        out = (out ^ column) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(31)
    return out.view(np.int64)


def _hashed(probes: int, scale: float, seed: int):
    """A function that adds to rows (id, v) the ``buckets`` that hold or may hold what is near: ``probes`` for each table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), batch.column(1)
            sizes = np.diff(vectors.offsets.to_numpy())
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                part = vectors.take(pa.array(rows))
                x = part.flatten().to_numpy().astype(float).reshape(len(rows), size)
                width = WIDTH * scale
                buckets = []
                for table in range(TABLES):
                    random = np.random.default_rng([seed, table, size])
                    at = x @ random.normal(size=(size, HASHES)) + random.uniform(0, width, HASHES)
                    cells = np.floor(at / width)
                    steps = [probe_order(d, width, probes) for d in at - cells * width] if probes > 1 else [np.zeros((1, HASHES), np.int64)] * len(rows)
                    taken = np.repeat(np.arange(len(rows)), [len(s) for s in steps])
                    buckets.append(_buckets(cells[taken].astype(np.int64) + np.concatenate(steps), table, size).reshape(len(rows), -1))
                visited = np.hstack(buckets)
                lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * visited.shape[1], visited.ravel())
                yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), part, lists], ["id", "v", "buckets"])

    return run


def _first_ranks(asked: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """The ``count`` rows of least score for each query, ties by the smaller id; a vector found twice counts once."""
    order = np.lexsort((ids, scores, asked))
    asked, ids, scores = asked[order], ids[order], scores[order]
    new = np.ones(len(order), bool)
    new[1:] = (asked[1:] != asked[:-1]) | (ids[1:] != ids[:-1])
    asked, ids, scores = asked[new], ids[new], scores[new]
    best = np.arange(len(asked)) - np.searchsorted(asked, asked) < count
    return asked[best], ids[best], scores[best]


def _nearest_in_cell(x: np.ndarray, ids: np.ndarray, queries: np.ndarray, asked: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, ...]]:
    """At least the ``count`` nearest of the vectors ``x`` for each query, some queries at a time.

    One matrix product gives the squared distances, less the query's own length, up to
    rounding. Only vectors that may be among the nearest by it get their exact distance.
    """
    lengths, rounding = (x * x).sum(axis=1), 32 * x.shape[1] * sys.float_info.epsilon
    last = min(count, len(x) - 1)  # one place more than asked for, as the query's own vector may take one
    for i in range(0, len(queries), step := max(1, PAIRS // len(x))):
        q, names = queries[i:i + step], asked[i:i + step]
        about = lengths - 2 * (q @ x.T)
        most = np.partition(about, last, axis=1)[:, last] + rounding * (lengths.max() + (q * q).sum(axis=1)) + sys.float_info.min
        # Not "<=": distances too large for a number can't be judged here and stay.
        row, near = np.nonzero(~(about > most[:, None]) & (ids != names[:, None]))
        scores = np.zeros(len(row))
        for k in range(0, len(row), EXACT_ROWS):
            some = slice(k, k + EXACT_ROWS)
            scores[some] = np.sqrt(((x[near[some]] - q[row[some]]) ** 2).sum(axis=1))
        found = names[row], ids[near], scores
        yield _first_ranks(*found, count) if len(row) > (count + 1) * len(q) else found  # many are equally near


def _cell_rows(vectors: pa.ListArray):
    """A function that gives some successive vectors of one size as the rows of a matrix."""
    values, starts = vectors.flatten().to_numpy().astype(float), vectors.offsets.to_numpy()
    return lambda a, b: values[starts[a] - starts[0]:starts[b] - starts[0]].reshape(b - a, -1)


def _nearest_in_part(count: int):
    """A function that ranks the vectors of a part's cells for the queries that visit them."""

    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(vectors) and len(queries):
            vectors, queries = vectors.sort_by("cell").combine_chunks(), queries.sort_by("cell").combine_chunks()
            ids, asked = vectors["id"].to_numpy(), queries["id"].to_numpy()
            cells = np.intersect1d(vectors["cell"].to_numpy(), queries["cell"].to_numpy())
            rows, visits = ([np.searchsorted(t["cell"].to_numpy(), cells, side) for side in ("left", "right")] for t in (vectors, queries))
            x, q = _cell_rows(vectors["v"].chunk(0)), _cell_rows(queries["v"].chunk(0))
            for a, b, c, d in zip(*rows, *visits, strict=True):
                found += _nearest_in_cell(x(a, b), ids[a:b], q(c, d), asked[c:d], count)
        asked, ids, scores = _first_ranks(*[np.concatenate(column) for column in zip(*found, strict=True)], count)
        return pa.table({"query_id": asked, "vec_id": ids, "score": scores})

    return run


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, queries: DataFrame, count: int = 10,
                       key: str = "vec_id", vector: str = "embedding", seed: int = 7) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the nearest vectors found for each query, by Euclidean distance.

    ``HASHES`` random projections cut space into the cells of a table. Each query visits
    its own cell and those most likely to hold its neighbours, in ``TABLES`` tables; all
    vectors found there are ranked by their exact distance in double precision, ties by
    the smaller id. A query's own row is left out. Large cells are dealt out in blocks of
    about ``BLOCK_ROWS`` vectors, all of which are searched.

    Vectors that are null, zero or hold a null or non-finite component take no part, nor
    do rows without an id; vectors are compared with those of their own size. Repeated
    rows count once. Queries whose cells hold fewer than ``count`` others are compared with
    all vectors, so fewer come out only where there are no more.
    """
    def usable(table: DataFrame) -> DataFrame:
        values = table.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"))
        if not isinstance(values.schema["v"].dataType.elementType, T.FloatType):  # these stay half as large
            values = values.withColumn("v", F.col("v").cast("array<double>"))
        finite = F.forall("v", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
        return values.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))

    def hashed(rows: DataFrame, probes: int, tag: str) -> DataFrame:
        """Each vector once, with its buckets."""
        columns = T.StructType([*rows.schema, T.StructField("buckets", T.ArrayType(T.LongType()))])
        return keep_table(spark, rows.dropDuplicates(["id"]).mapInArrow(_hashed(probes, scale, seed), columns), tag)

    square = F.aggregate(F.col("v").cast("array<double>"), F.lit(0.0), lambda total, x: total + x * x)
    lengths = usable(vectors).select("id", F.sqrt(square).alias("length")).dropDuplicates(["id"])
    scale = lengths.agg(F.avg("length")).first()[0] or 1.0
    index, wanted = hashed(usable(vectors), 1, "vector-cells"), hashed(usable(queries), PROBES, "query-cells")
    cells, probes = (table.select(F.explode("buckets").alias("bucket"), "id", "v") for table in (index, wanted))
    blocks = cells.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    blocks = broadcast_if_small(keep_table(spark, blocks, "cell-blocks"))
    parts = F.lit(1 + 2 * TABLES * index.count() // BLOCK_ROWS)

    def dealt(rows: DataFrame) -> DataFrame:
        cell = F.xxhash64("bucket", "block")
        return rows.select(cell.alias("cell"), "id", "v", F.pmod(cell, parts).alias("part")).groupBy("part")

    stored = cells.join(blocks, "bucket").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    asked = probes.join(blocks, "bucket").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    result = "query_id bigint, vec_id bigint, score double"
    found = keep_table(spark, dealt(stored).cogroup(dealt(asked)).applyInArrow(_nearest_in_part(count), result).distinct(), "near-vectors")
    served = found.groupBy("query_id").count().where(F.col("count") >= count)
    thin = keep_table(spark, wanted.join(served, F.col("id") == F.col("query_id"), "left_anti").select("id", "v"), "thin-queries")
    if not thin.isEmpty():
        everywhere = F.explode(F.sequence(F.lit(0).cast("long"), parts.cast("long") - 1))
        size = F.size("v").cast("long").alias("cell")  # only vectors of one size are compared
        all_rows = index.select(size, "id", "v", F.pmod(F.xxhash64("id"), parts.cast("long")).alias("part")).groupBy("part")
        missed = thin.select(size, "id", "v", everywhere.alias("part")).groupBy("part")
        found = found.unionByName(all_rows.cogroup(missed).applyInArrow(_nearest_in_part(count), result)).distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
