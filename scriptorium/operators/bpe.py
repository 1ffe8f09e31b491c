"""Byte-level BPE: word and pair counts, training, encoding, decoding, checks.

Training runs in rounds over the table of word types (one row per distinct pre-token
piece with its count); :func:`train_bpe` says how a round picks its merges. Lineage is cut
through ``spark.checkpoint.dir`` every few rounds.
"""

from __future__ import annotations

import functools
import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.functions.batches import list_array, mapped, portions
from scriptorium.functions.tokens import from_byte_chars

SEP = "\u0001"
MAX_ALPHABET = 100_000
WORDS_A_TASK = 50_000


# ---------------------------------------------------------------- counting

def word_counts(pieces: DataFrame, col: str = "pieces") -> DataFrame:
    """(piece, n): occurrences of every non-special piece over all rows."""
    e = pieces.select(F.explode(col).alias("p")).where(~F.col("p.special"))
    return e.groupBy(F.col("p.piece").alias("piece")).agg(F.count(F.lit(1)).alias("n"))


def _as_word(piece: Column) -> Column:
    """'abc' → SEP a SEP b SEP c SEP (symbols delimited on both sides)."""
    return F.concat(F.lit(SEP), F.array_join(F.split(piece, "(?!^)(?!\\z)", -1), SEP), F.lit(SEP))


def _pairs(sy: Column) -> Column:
    n = F.size(sy) - 1
    return F.zip_with(F.slice(sy, 1, n), F.slice(sy, 2, n),
                      lambda l, r: F.struct(l.alias("left"), r.alias("right")))


def _symbols(words: DataFrame) -> DataFrame:
    return words.withColumn("sy", F.split(F.expr("substring(s, 2, length(s) - 2)"), SEP, -1))


def pair_counts(words: DataFrame) -> DataFrame:
    """(left, right, n): adjacent symbol pairs weighted by word count (a pair repeated in
    one word counts each time). Input: (s, n) words in delimited form."""
    w = _symbols(words).where(F.size("sy") > 1)
    e = w.select(F.explode(_pairs(F.col("sy"))).alias("p"), "n")
    return e.groupBy(F.col("p.left").alias("left"), F.col("p.right").alias("right")).agg(F.sum("n").alias("n"))


def word_table(counts: DataFrame) -> DataFrame:
    """(s, n) from (piece, n): pieces split into characters (the byte symbols)."""
    return counts.select(_as_word(F.col("piece")).alias("s"), F.col("n").cast("long").alias("n"))


def pair_counts_of_pieces(counts: DataFrame) -> DataFrame:
    return pair_counts(word_table(counts)).where(F.col("n") > 0)


# ---------------------------------------------------------------- applying merges

def _multi_symbol(words: DataFrame) -> DataFrame:
    # A word with one symbol has exactly two separators and no pair left to merge.
    return words.where(F.length(F.regexp_replace("s", f"[^{SEP}]", "")) > 2)


# ---------------------------------------------------------------- exact training

def merge_symbols(sy: list[str], a: str, b: str) -> list[str]:
    """Merge every adjacent (a, b) of a symbol list, left to right without overlap."""
    out, i, n = [], 0, len(sy)
    while i < n:
        if i + 1 < n and sy[i] == a and sy[i + 1] == b:
            out.append(a + b)
            i += 2
        else:
            out.append(sy[i])
            i += 1
    return out


def _has_pair(sy: list[str], a: str, b: str) -> bool:
    return any(x == a and y == b for x, y in zip(sy, sy[1:]))


def speculate(words: list[tuple[list[str], int]], steps: int, first: tuple[str, str] | None = None,
              known: dict[tuple[str, str], int] | None = None) -> list[tuple[str, str]]:
    """One-merge-at-a-time BPE over a sample of words (symbols, n): its next ``steps``
    merges, ties to the smaller pair. ``first`` forces the first merge. ``known`` has counts of
    pairs over all words, from which the sample's are then brought up to date."""
    syms = [list(sy) for sy, _ in words]
    ns = [int(n) for _, n in words]
    counts: dict = defaultdict(int)
    where: dict = defaultdict(set)
    for w, sy in enumerate(syms):
        for p in zip(sy, sy[1:]):
            counts[p] += ns[w]
            where[p].add(w)
    counts.update(known or {})
    heap = [(-c, p[0], p[1]) for p, c in counts.items()]
    heapq.heapify(heap)
    out: list[tuple[str, str]] = []
    while len(out) < steps:
        best = first if (not out and first is not None) else None
        while best is None and heap:
            c, a, b = heapq.heappop(heap)
            if c < 0 and counts.get((a, b), 0) == -c:
                best = (a, b)
        if best is None:
            break
        out.append(best)
        a, b = best
        counts[best] = 0 if known else counts[best]  # what is left of it are words outside of the sample
        for w in list(where.get(best, ())):
            old = Counter(zip(syms[w], syms[w][1:]))
            syms[w] = merge_symbols(syms[w], a, b)
            new = Counter(zip(syms[w], syms[w][1:]))
            for p in old.keys() | new.keys():
                d = (new[p] - old[p]) * ns[w]
                if d and not (known and p == best):
                    counts[p] += d
                    heapq.heappush(heap, (-counts[p], p[0], p[1]))
                if new[p]:
                    where[p].add(w)
                else:
                    where[p].discard(w)
    return out


DELTA_ROWS = T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType()),
                           T.StructField("j", T.IntegerType()), T.StructField("d", T.LongType())])
WORDS = T.StructType([T.StructField("s", T.StringType()), T.StructField("n", T.LongType())])
FIRST_BEATEN = T.StructType([T.StructField("j", T.IntegerType())])


class _Partition:
    """The words of one partition with an index pair → words, so a merge touches only
    the words that contain its pair."""

    def __init__(self, strings, counts) -> None:
        self.syms = [x[1:-1].split(SEP) for x in strings]
        self.ns = [int(n) for n in counts]
        self.where: dict = defaultdict(set)
        for w, sy in enumerate(self.syms):
            for p in zip(sy, sy[1:]):
                self.where[p].add(w)

    def merge(self, a: str, b: str):
        """Apply (a, b) to every word holding it; yield (word, old pairs, new pairs)."""
        for w in list(self.where.get((a, b), ())):
            old = Counter(zip(self.syms[w], self.syms[w][1:]))
            self.syms[w] = merge_symbols(self.syms[w], a, b)
            new = Counter(zip(self.syms[w], self.syms[w][1:]))
            for p in old.keys() - new.keys():
                self.where[p].discard(w)
            for p in new.keys() - old.keys():
                self.where[p].add(w)
            yield w, old, new


def _replay(spec: list[tuple[str, str]]):
    """mapInPandas: replay the speculated merges on every word; emit the pair-count
    change each step causes, summed within the partition."""
    def run(batches):
        for pdf in batches:
            part = _Partition(pdf["s"], pdf["n"])
            acc: dict = defaultdict(int)
            for j, (a, b) in enumerate(spec):
                for w, old, new in part.merge(a, b):
                    for p in old.keys() | new.keys():
                        d = (new[p] - old[p]) * part.ns[w]
                        if d:
                            acc[(p[0], p[1], j)] += d
            if acc:
                keys = list(acc)
                yield pd.DataFrame({"left": [k[0] for k in keys], "right": [k[1] for k in keys],
                                    "j": [k[2] for k in keys], "d": [acc[k] for k in keys]})
    return run


def _apply(merges: list[tuple[str, str]]):
    """mapInPandas: apply merges in order to every word."""
    def run(batches):
        for pdf in batches:
            part = _Partition(pdf["s"], pdf["n"])
            for a, b in merges:
                for _ in part.merge(a, b):
                    pass
            yield pd.DataFrame({"s": [SEP + SEP.join(sy) + SEP for sy in part.syms], "n": part.ns})
    return run


def apply_merges(words: DataFrame, merges: list[tuple[str, str]]) -> DataFrame:
    """Apply merges in order to every word of a (s, n) table, as BPE does."""
    return words.mapInPandas(_apply(list(merges)), WORDS)


def _first_beaten(spec: list[tuple[str, str]], c: list[int]):
    """mapInPandas over changed pairs: the first step at which a changed pair would
    outrank the speculated merge of that step (count desc, then pair ascending)."""
    m = len(spec)
    cv = np.asarray(c, dtype=np.int64)
    at = defaultdict(list)
    for j, p in enumerate(spec):
        at[p].append(j)

    def run(batches):
        best = m
        for pdf in batches:
            for left, right, orig, ch in zip(pdf["left"], pdf["right"], pdf["orig"], pdf["changes"]):
                q = (left, right)
                dv = np.zeros(m + 1, dtype=np.int64)
                lo = m
                for item in ch:
                    j = int(item["j"])
                    if j + 1 < m:
                        dv[j + 1] += int(item["d"])
                        lo = min(lo, j + 1)
                if lo >= min(m, best):
                    continue
                cnt = (0 if orig is None or pd.isna(orig) else int(orig)) + np.cumsum(dv)[:m]
                beats = cnt > cv
                for j in np.nonzero(cnt == cv)[0]:
                    beats[j] = q < spec[j]
                for j in at.get(q, ()):
                    beats[j] = False
                beats[:lo] = False
                hit = np.nonzero(beats)[0]
                if hit.size:
                    best = min(best, int(hit[0]))
        yield pd.DataFrame({"j": [best]})
    return run


def verify(words: DataFrame, pc: DataFrame, spec: list[tuple[str, str]],
           top: list[tuple[str, str, int]], bound: tuple[str, str, int] | None, tasks: int) -> int:
    """Number of leading speculated merges that one-at-a-time BPE over the full word
    table would also make. ``pc``: the table's pair counts; ``top``: its leading pairs
    in rank order; ``bound``: the pair right after them (None: ``top`` is complete).
    ``tasks``: how many tasks add up the changes."""
    spark = words.sparkSession
    m = len(spec)
    deltas = words.mapInPandas(_replay(spec), DELTA_ROWS)
    # Summed per (pair, step) first, so a pair's list holds at most one entry per step
    # however many partitions saw it. Dealing by pair serves both sums.
    changed = (deltas.repartition(tasks, "left", "right").groupBy("left", "right", "j").agg(F.sum("d").alias("d"))
               .groupBy("left", "right")
               .agg(F.collect_list(F.struct("j", "d")).alias("changes"))
               .persist(StorageLevel.MEMORY_AND_DISK))
    # The pairs the driver reasons about: the speculation and the leading list (bounded).
    watch = spark.createDataFrame(list({(a, b) for a, b in spec} | {(a, b) for a, b, _ in top}),
                                  "left string, right string")
    orig = {(r.left, r.right): int(r.n) for r in pc.join(F.broadcast(watch), ["left", "right"]).collect()}
    hist: dict = defaultdict(dict)
    for r in changed.join(F.broadcast(watch), ["left", "right"]).collect():
        for item in r.changes:
            hist[(r.left, r.right)][item.j] = hist[(r.left, r.right)].get(item.j, 0) + int(item.d)

    def count_at(p, j):
        return orig.get(p, 0) + sum(d for i, d in hist.get(p, {}).items() if i < j)

    c = [count_at(p, j) for j, p in enumerate(spec)]
    limit = next((j for j, cj in enumerate(c) if cj <= 0), m)
    # Unchanged pairs: the first listed pair not yet changed at step j.
    first_change = {(a, b): min(hist[(a, b)]) if (a, b) in hist else m for a, b, _ in top}
    ptr = 0
    for j in range(limit):
        while ptr < len(top) and first_change[top[ptr][:2]] < j:
            ptr += 1
        mine = (-c[j], spec[j][0], spec[j][1])
        k = ptr
        while k < len(top) and (first_change[top[k][:2]] < j or top[k][:2] == spec[j]):
            k += 1
        if k < len(top):
            if (-top[k][2], top[k][0], top[k][1]) < mine:
                limit = j
                break
        elif bound is not None and not mine < (-bound[2], bound[0], bound[1]):
            limit = j
            break
    if limit > 1:
        scored = changed.join(pc, ["left", "right"], "left").select(
            "left", "right", F.col("n").alias("orig"), "changes")
        hit = scored.mapInPandas(_first_beaten(spec[:limit], c[:limit]), FIRST_BEATEN).agg(F.min("j")).collect()
        if hit and hit[0][0] is not None:
            limit = min(limit, int(hit[0][0]))
    changed.unpersist()
    return max(limit, 1) if c and c[0] > 0 else 0


@dataclass
class TrainedBPE:
    vocab: list[tuple[str, int, bool]]
    merges: list[tuple[str, str]]
    rounds: int
    corpus_files: int = 0
    folder: str | None = None

    def vocab_df(self, spark) -> DataFrame:
        return spark.createDataFrame(self.vocab, "token string, id int, is_special boolean")

    def merges_df(self, spark) -> DataFrame:
        return spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(self.merges)],
                                     "rank int, left string, right string")


def load_trained(spark, folder: str) -> TrainedBPE:
    """Read a tokenizer written as ``<folder>/vocab`` and ``<folder>/merges`` Parquet tables.

    Both are bounded by the vocabulary size, which is what encoding ships to the tasks.
    """
    vocab = [(r.token, int(r.id), bool(r.is_special))
             for r in spark.read.parquet(f"{folder}/vocab").orderBy("id").collect()]
    merges = [(r.left, r.right) for r in spark.read.parquet(f"{folder}/merges").orderBy("rank").collect()]
    return TrainedBPE(vocab=vocab, merges=merges, rounds=0, folder=folder)


def _checkpoint(df: DataFrame) -> DataFrame:
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df


def base_vocab(counts: DataFrame, specials: list[str]) -> list[tuple[str, int, bool]]:
    """Specials first (ids 0.., repeats dropped), then the byte symbols seen, sorted."""
    vocab: list[tuple[str, int, bool]] = []
    seen: set = set()
    for t in specials:
        if t not in seen:
            seen.add(t)
            vocab.append((t, len(vocab), True))
    alphabet_rows = (counts.select(F.explode(F.split("piece", "(?!^)(?!\\z)", -1)).alias("c"))
                     .where(F.col("c") != "").distinct().limit(MAX_ALPHABET + 1).collect())
    if len(alphabet_rows) > MAX_ALPHABET:
        raise ValueError("alphabet too large for a byte-level vocabulary")
    for ch in sorted(r.c for r in alphabet_rows):
        if ch not in seen:
            seen.add(ch)
            vocab.append((ch, len(vocab), False))
    return vocab


def _first_rows(df: DataFrame, count: int, *order) -> list:
    """The first ``count`` rows in ``order``. One task merges those of all others, so only they reach the driver."""
    return df.orderBy(*order).limit(count).coalesce(1).collect()


def train_bpe(counts: DataFrame, specials: list[str], vocab_size: int = 50000, exact: bool = True,
              batch: int = 1024, fast_batch: int = 4096, sample: int = 200_000, top: int = 4096, checkpoint_every: int = 4,
              max_rounds: int | None = None) -> TrainedBPE:
    """Train merges over a word-count table (piece, n) until ``vocab_size`` tokens or no
    pair is left.

    ``exact=True`` gives the one-merge-at-a-time result (ties: smaller pair by symbol
    text): each round speculates up to ``batch`` merges on the ``sample`` most frequent
    words and keeps the prefix that :func:`verify` proves on the full table.
    ``exact=False`` starts each round from the counts of all words too, but then takes up to
    ``fast_batch`` speculated merges unproven. Rare words catch up with the next round's counts;
    where the sample holds all words the result is the exact one. That takes fewer rounds, and
    each reads the words once less.

    A round has many small jobs, and every task reports to the driver. So the number of tasks
    follows the number of words, not the shuffle partitions chosen for the corpus.
    """
    if vocab_size <= 0:
        raise ValueError("vocab_size must be positive")
    vocab = base_vocab(counts, specials)
    seen = {t for t, _, _ in vocab}
    tasks = max(counts.sparkSession.sparkContext.defaultParallelism, -(-counts.count() // WORDS_A_TASK))
    words = _multi_symbol(word_table(counts)).coalesce(tasks).persist(StorageLevel.MEMORY_AND_DISK)
    merges: list[tuple[str, str]] = []
    head = _first_rows(words, sample, F.desc("n"), "s")  # merged here as the table is
    sampled = _Partition([r.s for r in head], [r.n for r in head])
    rounds, steps = 0, min(batch, 64) if exact else fast_batch
    while len(vocab) < vocab_size and (max_rounds is None or rounds < max_rounds):
        pc = pair_counts(words).coalesce(tasks).persist(StorageLevel.MEMORY_AND_DISK)
        lead = _first_rows(pc, top + 1, F.desc("n"), "left", "right")
        if not lead:
            pc.unpersist()
            break
        listed = [(r.left, r.right, int(r.n)) for r in lead[:top]]
        bound = (lead[top].left, lead[top].right, int(lead[top].n)) if len(lead) > top else None
        room = vocab_size - len(vocab)
        known = None if exact else {(a, b): n for a, b, n in listed}
        spec = speculate([(sy, n) for sy, n in zip(sampled.syms, sampled.ns, strict=True) if len(sy) > 1], min(steps, room), listed[0][:2], known)
        if exact:
            keep = verify(words, pc, spec, listed, bound, tasks)
            chosen = spec[:keep]
            steps = min(batch, steps * 2) if keep == len(spec) else max(16, keep * 2)
        else:
            chosen = spec
        pc.unpersist()
        if not chosen:
            break
        for a, b in chosen:
            if len(vocab) >= vocab_size:
                break
            merges.append((a, b))
            if a + b not in seen:
                seen.add(a + b)
                vocab.append((a + b, len(vocab), False))
        for a, b in chosen:
            for _ in sampled.merge(a, b):
                pass
        rounds += 1
        nxt = _multi_symbol(apply_merges(words, chosen)).persist(StorageLevel.MEMORY_AND_DISK)
        if rounds % checkpoint_every == 0:
            nxt = _checkpoint(nxt)
        nxt.count()
        words.unpersist()
        words = nxt
    words.unpersist()
    return TrainedBPE(vocab=vocab, merges=merges, rounds=rounds)



# ---------------------------------------------------------------- encoding

def _bpe(piece: str, ranks: dict) -> list[str]:
    parts = list(piece)
    while len(parts) > 1:
        best, best_rank = None, None
        for i in range(len(parts) - 1):
            r = ranks.get((parts[i], parts[i + 1]))
            if r is not None and (best_rank is None or r < best_rank):
                best, best_rank = i, r
        if best is None:
            break
        a, b = parts[best], parts[best + 1]
        out, i = [], 0
        while i < len(parts):
            if i < len(parts) - 1 and parts[i] == a and parts[i + 1] == b:
                out.append(a + b)
                i += 2
            else:
                out.append(parts[i])
                i += 1
        parts = out
    return parts


def ranks_from_merges(merges: list[tuple[str, str]]) -> dict:
    ranks: dict = {}
    for i, m in enumerate(merges):
        ranks.setdefault(tuple(m), i)
    return ranks


def longest_match_count(text: str, lengths: dict[str, list[int]], tokens: set[str]) -> int:
    """Tokens that cover ``text`` when the longest match is taken each time, from the left.

    ``lengths`` has, for each first character, the lengths of its tokens, longest first.
    A character where no token matches counts as one.
    """
    at, n = 0, 0
    while at < len(text):
        at += next((k for k in lengths.get(text[at], ()) if text[at:at + k] in tokens), 1)
        n += 1
    return n


def longest_match_size(text: Column, vocab: list[str]) -> Column:
    """Number of tokens of a text column under a vocabulary of plain text without merges.

    One space goes before a text that isn't empty; spaces and line feeds are written as in
    byte-level vocabularies ('Ġ', 'Ċ').
    """
    tokens = {t for t in vocab if t}
    found: dict[str, set[int]] = defaultdict(set)
    for t in tokens:
        found[t[0]].add(len(t))
    lengths = {c: sorted(ks, reverse=True) for c, ks in found.items()}

    def count(t: str | None) -> int:
        shown = " " + t if t else ""
        return longest_match_count(shown.replace(" ", "Ġ").replace("\n", "Ċ"), lengths, tokens)

    @F.arrow_udf(T.LongType())
    def _size(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return mapped(batches, count, pa.int64())

    return _size(text)


ENCODED = T.ArrayType(T.IntegerType())


def _piece_rows(batches: Iterator[pa.Array]) -> Iterator[list[list[tuple[str, bool]]]]:
    """Rows of pieces as lists of (piece, special), null as none, a portion at a time."""
    for few in portions(batches):
        flat = few.flatten()
        found = iter(zip(flat.field("piece").to_pylist(), flat.field("special").to_pylist(), strict=True))
        yield [list(islice(found, n or 0)) for n in few.value_lengths().to_pylist()]


def encode_col(pieces: Column, ranks: dict, ids: dict, unk_id: int | None) -> Column:
    """Token ids of a pieces column (array<struct<piece, special>>).

    Each task keeps a cache of encoded pieces over all of its batches, so a frequent word is
    encoded once per task, not once per occurrence; nothing is shuffled.
    """
    @F.arrow_udf(ENCODED)
    def _enc(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @functools.lru_cache(maxsize=1 << 16)
        def piece_ids(p: str) -> tuple:
            out = []
            for t in _bpe(p, ranks):
                i = ids.get(t, unk_id)
                if i is not None:
                    out.append(i)
            return tuple(out)

        def one(row: list[tuple[str, bool]]) -> list[int]:
            out: list[int] = []
            for p, special in row:
                if special:
                    i = ids.get(p, unk_id)
                    if i is not None:
                        out.append(i)
                else:
                    out.extend(piece_ids(p))
            return out

        for rows in _piece_rows(batches):
            yield pa.array(map(one, rows), pa.list_(pa.int32()), size=len(rows))

    return _enc(pieces)


PIECE_IDS = T.ArrayType(T.ArrayType(T.IntegerType()))


def encode_pieces_col(pieces: Column, ranks: dict, ids: dict, unk_id: int | None) -> Column:
    """Token ids per piece (array<array<int>>), so callers can cut between pieces."""
    @F.arrow_udf(PIECE_IDS)
    def _enc(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @functools.lru_cache(maxsize=1 << 16)
        def piece_ids(p: str, special: bool) -> tuple:
            toks = [p] if special else _bpe(p, ranks)
            return tuple(i for i in (ids.get(t, unk_id) for t in toks) if i is not None)

        for rows in _piece_rows(batches):
            found = [piece_ids(*piece) for row in rows for piece in row]
            flat = list_array(map(len, found), pa.array(chain.from_iterable(found), pa.int32()))
            yield list_array(map(len, rows), flat)

    return _enc(pieces)


WINDOWS = T.ArrayType(T.StructType([T.StructField("start_tok", T.IntegerType()),
                                    T.StructField("n_tok", T.IntegerType()),
                                    T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def cut_at_pieces(per_piece: list[list[int]], window: int, stride: int) -> list[dict]:
    """Windows of whole pieces: each starts at the first piece boundary at or after the
    previous start plus ``stride`` and takes pieces while it holds at most ``window``
    tokens (one piece at least); the last window is the first that reaches the end."""
    offsets, total = [], 0
    for p in per_piece:
        offsets.append(total)
        total += len(p)
    out: list[dict] = []
    k = 0
    while k < len(per_piece):
        start, n, end = offsets[k], 0, k
        while end < len(per_piece) and (n + len(per_piece[end]) <= window or end == k):
            n += len(per_piece[end])
            end += 1
        out.append({"start_tok": start, "n_tok": n, "ids": [i for p in per_piece[k:end] for i in p]})
        if end >= len(per_piece):
            break
        nxt = k
        while nxt < len(per_piece) and offsets[nxt] < start + stride:
            nxt += 1
        k = max(nxt, k + 1)
    return [w for w in out if w["n_tok"] > 0]


ARROW_WINDOWS = pa.list_(pa.struct([("start_tok", pa.int32()), ("n_tok", pa.int32()), ("ids", pa.list_(pa.int32()))]))


def piece_windows(per_piece: Column, window: int, stride: int) -> Column:
    @F.arrow_udf(WINDOWS)
    def _cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return mapped(batches, lambda pp: [] if pp is None else cut_at_pieces(pp, window, stride), ARROW_WINDOWS)

    return _cut(per_piece)


def decode_col(ids_col: Column, id_to_token: dict, special_ids: set) -> Column:
    """Text of token ids: specials as written, other tokens through the byte map."""
    @F.arrow_udf(T.StringType())
    def _dec(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def one(arr):
            if arr is None:
                return None
            out, buf = [], []
            for i in arr:
                t = id_to_token.get(i, "")
                if i in special_ids:
                    if buf:
                        out.append(from_byte_chars("".join(buf)).decode("utf-8", "replace"))
                        buf = []
                    out.append(t)
                else:
                    buf.append(t)
            if buf:
                out.append(from_byte_chars("".join(buf)).decode("utf-8", "replace"))
            return "".join(out)

        return mapped(batches, one, pa.string())

    return _dec(ids_col)


def vocab_maps(vocab_rows) -> tuple[dict, dict, set]:
    """token → id (smallest id wins), id → token, and the special ids."""
    ids, back, specials = {}, {}, set()
    for t, i, sp in vocab_rows:
        if t not in ids or i < ids[t]:
            ids[t] = i
        back.setdefault(i, t)
        if sp:
            specials.add(i)
    return ids, back, specials
