"""Ranked search of many queries over all documents: Block-Max MaxScore on shards of an inverted index.

The documents are read once to count the queries' terms. Their postings are then searched shard
by shard inside the tasks; only each task's best documents for each query are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scriptorium.llm.tables import keep_table

#: Term characters: ASCII letters and digits, and all of those beyond ASCII. Blanks for the others, A-Z in lower case.
TERM_BYTES = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
BEST = 50
#: Queries searched in one pass, which bounds what is sent to the tasks.
PASS_QUERIES = 5_000
#: Documents of a shard of the index, and of a block with a maximum of its own.
SHARD_DOCS, BLOCK_DOCS = 4_096, 64
#: Parts in which the best documents of one query are merged first.
MERGE_PARTS = 32


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text in order; null has none."""
    return (text or b"").translate(TERM_BYTES).split()


def _read_postings(vocabulary: dict[bytes, int]):
    """mapInArrow: for each document (doc, text) its length in terms and the known terms with their counts."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, held, terms, counts = [], [0], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = terms_of(text)
                found = Counter(term for term in map(vocabulary.get, words) if term is not None)
                sizes.append(len(words))
                terms.extend(found.keys())
                counts.extend(found.values())
                held.append(len(terms))
            ends = pa.array(held, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(sizes, pa.int64()), *lists], ["doc", "n", "terms", "counts"])
    return read


@dataclass
class Shard:
    """Postings of some documents, by term and then by document, in blocks of a range of documents.

    A posting is kept as the place of its document and the term's count there; its part of a
    score is worked out when its block is opened. Only the largest part of each block is kept.
    """

    docs: np.ndarray
    norms: np.ndarray
    first: np.ndarray  # place of each term's first posting, and the end
    places: np.ndarray
    counts: np.ndarray
    most: dict[int, np.ndarray]  # for each term the largest part in every block

    @classmethod
    def of(cls, docs: np.ndarray, norms: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, n_terms: int) -> Shard:
        order = np.argsort(terms, kind="stable")
        places = np.repeat(np.arange(len(docs)), sizes)[order]
        terms, counts = terms[order], counts[order]
        first = np.searchsorted(terms, np.arange(n_terms + 1))
        shard = cls(docs, norms, first, places.astype(np.uint16), counts, {})
        if len(terms):
            parts = shard.parts(slice(None))
            blocks = places // BLOCK_DOCS
            starts = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (blocks[1:] != blocks[:-1])])
            largest = np.maximum.reduceat(parts, starts)
            for term, found in zip(*_runs(terms[starts]), strict=True):
                shard.most[term] = np.zeros(-(-len(docs) // BLOCK_DOCS), np.int64)
                shard.most[term][blocks[starts[found]]] = largest[found]
        return shard

    def parts(self, which) -> np.ndarray:
        """Saturated counts of postings: how much each adds to a score per unit of its term's weight."""
        counts = self.counts[which].astype(np.int64)
        return 1_000_000_000 * counts // (1000 * counts + 20 * self.norms[self.places[which]])


def _runs(values: np.ndarray) -> tuple[list[int], list[slice]]:
    """The values of a sorted array with the slice that holds each."""
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    return values[starts].tolist(), [slice(a, b) for a, b in zip(starts, [*starts[1:], len(values)], strict=True)]


def search_shard(shard: Shard, query: list[tuple[int, int]], count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard that may be among the ``count`` best of ``query`` (term, weight), with exact scores.

    ``least`` is the score that a document needs at least. Terms are ordered by the most they
    can add; those that can't reach ``least`` together are not essential: they bring no
    documents of their own. A document of the essential terms is given up as soon as its score
    and the block maxima of the terms left can't reach ``least``, before their postings are read.
    """
    held = sorted((int(shard.most[term].max()) * weight, term, weight) for term, weight in query if term in shard.most)
    reach = np.cumsum([bound for bound, _, _ in held])
    scores = np.zeros(len(shard.docs), np.int64)
    optional = int(np.searchsorted(reach, least, side="left"))
    for _, term, weight in held[optional:]:
        which = slice(shard.first[term], shard.first[term + 1])
        scores[shard.places[which]] += weight * shard.parts(which)
    alive = np.flatnonzero(scores)
    if optional and len(alive):
        limits = np.cumsum([weight * shard.most[term] for _, term, weight in held[:optional]], axis=0)
        for i in range(optional - 1, -1, -1):
            if len(alive) > count:
                least = max(least, int(np.partition(scores[alive], -count)[-count]))
            alive = alive[scores[alive] + limits[i][alive // BLOCK_DOCS] >= least]
            if not len(alive):
                break
            _, term, weight = held[i]
            wanted = np.zeros(limits.shape[1], bool)
            wanted[alive // BLOCK_DOCS] = True
            at = np.arange(shard.first[term], shard.first[term + 1])
            at = at[wanted[shard.places[at] // BLOCK_DOCS]]
            scores[shard.places[at]] += weight * shard.parts(at)
    alive = alive[scores[alive] >= max(1, least)]
    return shard.docs[alive], scores[alive]


def _search(queries: dict[int, list[tuple[int, int]]], n_terms: int, docs_total: int, terms_total: int, count: int):
    """mapInArrow over postings: the best documents of this task for each query, over all of its shards."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in queries}
        for batch in batches:
            for rows in (batch.slice(i, SHARD_DOCS) for i in range(0, batch.num_rows, SHARD_DOCS)):
                terms, counts = rows.column("terms"), rows.column("counts")
                norms = 50 + 50 * rows.column("n").to_numpy() * docs_total // terms_total
                shard = Shard.of(rows.column("doc").to_numpy(), norms, np.diff(terms.offsets.to_numpy()),
                                 terms.flatten().to_numpy(), counts.flatten().to_numpy(), n_terms)
                for item, query in queries.items():
                    docs, scores = best[item]
                    found, reached = search_shard(shard, query, count, int(scores[-1]) if len(scores) == count else 1)
                    docs, scores = np.concatenate([docs, found]), np.concatenate([scores, reached])
                    order = np.lexsort((docs, -scores))[:count]
                    best[item] = docs[order], scores[order]
        items = np.repeat(np.fromiter(best, np.int64, len(best)), [len(docs) for docs, _ in best.values()])
        columns = [np.concatenate([np.zeros(0, np.int64), *(found[i] for found in best.values())]) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(items), *map(pa.array, columns)], ["item", "doc", "score"])
    return search


def _top(rows: DataFrame, count: int, *keys) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def search_documents(spark: SparkSession, docs: DataFrame, queries: DataFrame, count: int = BEST) -> DataFrame:
    """Rows (item_id, rank, doc_id, score): the ``count`` best documents for each row of ``queries``.

    ``docs`` has doc_id and text, ``queries`` item_id and text, both ids whole numbers. A
    document's score adds up, for every distinct term of the query, the term's weight (rarer
    terms weigh more) times its count there, which saturates and counts less in long documents.
    All arithmetic is in whole numbers, so equal documents have equal scores; these are ordered
    by doc_id. Documents that share no term with a query are never returned. Null and empty
    texts have no terms. Rows without an id are neither returned nor searched for, though such
    documents count in the statistics. Queries with one item_id are searched as one.
    """
    items = keep_table(spark, queries.where("item_id is not null").select("item_id", F.coalesce("text", F.lit("")).alias("text")), "queries")
    passes = -(-items.count() // PASS_QUERIES)
    found = [_search_pass(spark, docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i), count) for i in range(max(1, passes))]
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    return rows


def _search_pass(spark: SparkSession, docs: DataFrame, items: DataFrame, count: int) -> DataFrame:
    held: dict[int, set[bytes]] = {}
    for row in items.collect():  # PASS_QUERIES rows or so
        held.setdefault(row.item_id, set()).update(terms_of(row.text.encode()))
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*held.values())))}
    read = docs.select(F.col("doc_id").cast("long").alias("doc"), "text").mapInArrow(_read_postings(vocabulary), "doc long, n long, terms array<int>, counts array<int>")
    postings = keep_table(spark, read, "postings")
    total = postings.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holding = {r.term: r.docs for r in postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("docs")).collect()}
    weights = {term: math.floor(1000 * math.log((2 * total.docs + 2) / (2 * n + 1))) for term, n in holding.items()}
    weighted = {item: [(vocabulary[t], weights[vocabulary[t]]) for t in sorted(terms) if vocabulary[t] in weights] for item, terms in held.items()}
    known = postings.where("doc is not null and size(terms) > 0")
    best = known.mapInArrow(_search(weighted, len(vocabulary), total.docs, max(1, total.terms), count), "item long, doc long, score long")
    part = F.pmod(F.xxhash64("doc"), F.lit(MERGE_PARTS))
    merged = _top(_top(best.withColumn("part", part), count, "item", "part").drop("rank"), count, "item")
    return merged.select(F.col("item").alias("item_id"), F.col("rank").cast("int").alias("rank"), F.col("doc").alias("doc_id"), "score")


# DuckDB statement that states the ranking over the raw tables documents and benchmark.
_TERMS = r"regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"
LEXICAL_SEARCH_SQL = f"""
WITH held AS (SELECT doc_id, unnest({_TERMS}) AS term FROM documents),
     sizes AS (SELECT doc_id, count(*) AS n FROM held GROUP BY doc_id),
     total AS (SELECT CAST(count(*) AS BIGINT) AS docs, CAST(sum(n) AS BIGINT) AS terms FROM sizes),
     counts AS (SELECT term, doc_id, count(*) AS tf FROM held GROUP BY ALL),
     weights AS (SELECT term, CAST(floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
                 FROM counts, total GROUP BY term),
     wanted AS (SELECT DISTINCT item_id, unnest({_TERMS}) AS term FROM benchmark),
     scores AS (SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // terms)))) AS BIGINT) AS score
                FROM wanted JOIN counts USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), total GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50"""
