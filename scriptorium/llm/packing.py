"""Packing documents into token sequences of one length by bulk best fit."""

from __future__ import annotations

import bisect
import functools
import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scriptorium.functions.tokens import GPT2_PATTERN, char_to_byte
from scriptorium.llm.segments import balanced_batches, evenly_spaced
from scriptorium.llm.tables import keep_table

PIECES = "array<struct<start: bigint, length: bigint, ids_crc32: bigint>>"
RUNS = "length bigint, first_rank bigint, n bigint, first_sequence bigint, offset bigint"
RANK_GROUP_ROWS = 20_000
#: Texts of about this many bytes are split and encoded together.
BATCH_BYTES = 1 << 23


class ByteLevelIds:
    """Token ids of texts, as little-endian 32-bit numbers.

    ``tiktoken`` runs the merges of the tokenizer file several times faster than
    ``tokenizers``; ids are the same for vocabularies numbered in merge order.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = char_to_byte()
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding(path, pat_str=GPT2_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = tuple(special)
        self.opens = np.zeros(max([*ranks.values(), *special.values()]) + 1, bool)  # tokens that begin with a blank
        self.opens[[i for token, i in ranks.items() if token[:1] == b" "]] = True

    def _plain(self, text: str) -> bool:
        return evenly_spaced(text) and not any(token in text for token in self.special)

    def text_ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text; special strings in a text give their special ids."""
        for batch in balanced_batches(texts, BATCH_BYTES):
            plain = [self._plain(text) for text in batch]
            known = self._spaced_ids([text for text, ok in zip(batch, plain, strict=True) if ok])
            for text, ok in zip(batch, plain, strict=True):
                yield next(known) if ok else np.array(self.encoding.encode(text, allowed_special="all"), "<u4")

    def _spaced_ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of evenly spaced texts: each different word of the batch is encoded once."""
        if not texts:
            return
        cut = pc.split_pattern(pa.array(texts, pa.string()), " ")
        words = cut.flatten().dictionary_encode()
        one = pa.ListArray.from_arrays([0, len(words.dictionary)], words.dictionary)
        ids = np.array(self.encoding.encode_ordinary(" " + pc.binary_join(one, " ")[0].as_py()), "<u4")
        start = np.flatnonzero(self.opens[ids])
        size = np.diff(np.append(start, len(ids)))
        word, ends = words.indices.to_numpy(), cut.offsets.to_numpy()
        sizes = size[word]
        after = np.cumsum(sizes)
        found = ids[np.arange(after[-1]) + np.repeat(start[word] - after + sizes, sizes)]
        for text, first, last in zip(texts, ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            head = np.array(self.encoding.encode_ordinary(text.partition(" ")[0]), "<u4")  # has no blank before it
            yield np.concatenate([head, found[after[first]:after[last - 1]]])


@functools.lru_cache(maxsize=2)
def byte_level_ids(path: str) -> ByteLevelIds:
    """The worker's tokenizer for the file at ``path``."""
    return ByteLevelIds(path)


def token_pieces(tokenizer_file: str, capacity: int, end_id: int):
    """A function of a text column: the pieces of at most ``capacity`` tokens of each text.

    ``end_id`` follows the text's ids. A longer document is cut so that every piece but
    the first is full.
    """

    @F.arrow_udf(PIECES)
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, end = byte_level_ids(tokenizer_file), np.array([end_id], "<u4")
        for texts in batches:
            offsets, starts, lengths, sums = [0], [], [], []
            for ids in table.text_ids([text or "" for text in texts.to_pylist()]):
                ids = np.concatenate([ids, end])
                start, total = 0, len(ids)
                while start < total:
                    length = (total - start - 1) % capacity + 1
                    starts.append(start)
                    lengths.append(length)
                    sums.append(zlib.crc32(ids[start:start + length]))
                    start += length
                offsets.append(len(starts))
            rows = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (starts, lengths, sums)],
                                              ["start", "length", "ids_crc32"])
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)

    # Exploding the pieces filters on them first, which would else run the function a second time.
    return pieces.asNondeterministic()


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Match all documents with gaps, given how many documents have each length.

    Documents of one length are alike, and so are sequences with one free size, so sorting
    both leaves at most ``capacity`` classes each. One step sweeps to the successor of a
    length, the smallest free size that holds it, and matches as many documents as there
    are such gaps; the others go on to the next size, and to new sequences after the last.
    Every match is a run: documents of ``length`` ranked from ``first_rank`` on go into as
    many sequences from ``first_sequence`` on, at ``offset``. The work depends on
    ``capacity``, not on the number of documents.
    """
    runs, gaps, sizes, sequences = [], {}, [], 0  # gaps: free size -> [(first sequence, number)]

    def free(size: int, first: int, n: int) -> None:
        if size:
            if size not in gaps:
                gaps[size] = []
                bisect.insort(sizes, size)
            gaps[size].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):  # no gap holds it: open sequences, each with as many as fit
                n = -(-left // (capacity // length))
                free(capacity, sequences, n)
                sequences += n
                continue
            size = sizes[at]
            first, n = gaps[size].pop()
            if not gaps[size]:
                del gaps[size], sizes[at]
            used = min(n, left)
            runs.append((length, rank, used, first, capacity - size))
            free(size - length, first, used)
            if used < n:
                free(size, first + used, n - used)
            rank, left = rank + used, left - used
    return runs


def _ranked(pieces: DataFrame, groups: int) -> DataFrame:
    """``pieces`` with ``rank`` from 0 among those of equal length.

    Rows are numbered in hashed groups and each group starts where the ones before it end,
    so a length that most documents share is spread over many tasks.
    """
    order = ["doc_id", "piece", "start", "ids_crc32"]
    spread = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (spread.groupBy("length", "part").agg(F.count("*").alias("n"))
              .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy(*order)) - 1
    return (spread.withColumn("within", within).join(starts, ["length", "part"])
            .withColumn("rank", F.col("before") + F.col("within")).drop("part", "within", "before"))


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str, capacity: int = 1024,
                   end_id: int = 2, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Place every token of ``docs`` in sequences of at most ``capacity`` tokens.

    Returns one row for each piece: doc_id, piece (from 0), start (tokens of the document
    before it), length, ids_crc32 (of its ids as little-endian 32-bit numbers),
    sequence_id and offset (its place there; sequences have no gaps between pieces).
    A null or empty text is its end token alone. Repeated rows are packed as often as they
    occur, rows with a null key too. No documents give no rows.
    """
    cut = (docs.select(F.col(key).alias("doc_id"), token_pieces(tokenizer_file, capacity, end_id)(F.col(text)).alias("pieces"))
           .select("doc_id", F.posexplode("pieces").alias("piece", "at")).select("doc_id", "piece", "at.*"))
    pieces = keep_table(spark, cut, "token-pieces")
    counts = dict(pieces.groupBy("length").count().collect())  # at most `capacity` rows
    runs = F.broadcast(spark.createDataFrame(best_fit_runs(counts, capacity), RUNS))
    ranked = _ranked(pieces, 1 + sum(counts.values()) // RANK_GROUP_ROWS)
    fits = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("n"))
    return (ranked.join(runs, "length").where(fits)
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset"))
