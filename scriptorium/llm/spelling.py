"""Spelling variants: words one edit apart, and the common word that a rare one stands for.

Letters are hashed to a few symbols, which leaves short texts over a small alphabet. Their
one-edit neighbourhoods are small enough to be listed in full and joined with the reduced
words; what meets there is then verified on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.llm.shingles import FACTORS, mix
from scriptorium.llm.tables import keep_table

#: Letters become so many symbols: more give longer neighbourhoods, fewer give more pairs to verify.
SYMBOLS = 6
LEAST_LENGTH = 7
LEAST_COUNT = 2
#: A word stands for a near one that is at least so many times as frequent.
TIMES = 10
#: Keys worked out at once.
BATCH_KEYS = 1 << 21
BASE = FACTORS[1]
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def reduced_keys(words: list[str]) -> pa.ListArray:
    """For each word the hash of its reduced form, then those of the reduced forms one edit away.

    Of two words one edit apart it is enough that one lists the other: the longer one lists
    what is left without one symbol, and of equally long ones the one with the smaller
    symbol lists the replacement. So every pair is met once, and no insertions are needed.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order, sizes, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for length in np.unique(lengths).tolist():
        alike = np.flatnonzero(lengths == length)
        step = max(1, BATCH_KEYS // (length * SYMBOLS + 1))
        for rows in (alike[i:i + step] for i in range(0, len(alike), step)):
            letters = np.frombuffer("".join(words[i] for i in rows).encode("utf-32-le"), np.uint32).reshape(len(rows), length)
            symbols = mix(letters.astype(np.uint64)) % np.uint64(SYMBOLS) + np.uint64(1)
            powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(max(0, length - 1), BASE)]), dtype=np.uint64)[:length]
            sums = np.concatenate([np.zeros((len(rows), 1), np.uint64), np.cumsum(symbols * powers, axis=1, dtype=np.uint64)], axis=1)
            whole = sums[:, -1:]
            without = sums[:, :-1] + (whole - sums[:, 1:]) * INVERSE
            once = np.ones(symbols.shape, bool)
            once[:, 1:] = symbols[:, 1:] != symbols[:, :-1]  # any symbol of a run leaves the same
            keys, used = [whole, without], [np.ones(whole.shape, bool), once]
            for symbol in np.arange(2, SYMBOLS + 1, dtype=np.uint64):
                keys.append(whole + (symbol - symbols) * powers)
                used.append(symbols < symbol)
            listed = np.concatenate(used, axis=1)
            order.append(rows)
            sizes.append(listed.sum(axis=1))
            found.append(np.concatenate(keys, axis=1)[listed])
    ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found).view(np.int64)))
    return lists.take(pa.array(np.argsort(np.concatenate(order))))


@F.arrow_udf(T.ArrayType(T.LongType()))
def reduced_neighbours(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for words in batches:
        yield reduced_keys(words.to_pylist())


def words_of(text: Column | str, least: int = 1) -> Column:
    """Runs of at least ``least`` Latin letters of a text, of which only A to Z are lower-cased."""
    runs = F.regexp_extract_all(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")),
                                F.lit(f"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def near_pairs(spark: SparkSession, words: DataFrame) -> DataFrame:
    """Pairs (word, n, other, other_n) of ``words`` (word, n; no word twice) one edit apart, each pair once."""
    listed = words.select("word", "n", F.posexplode(reduced_neighbours("word")).alias("place", "key"))
    own = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.get(reduced_neighbours("word"), F.lit(0)).alias("key"))
    one_edit = F.levenshtein("word", "other", 1) == 1
    return listed.join(own, "key").where((F.col("place") > 0) | (F.col("word") < F.col("other"))).where(one_edit).select("word", "n", "other", "other_n")


def last_forms(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """Rows (word, root) for ``forms`` (word, form): the end of the way from form to form.

    Every turn doubles the steps taken, and forms grow tenfold in frequency, so a few turns do.
    """
    steps = keep_table(spark, forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = keep_table(spark, steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return steps


def group_spellings(spark: SparkSession, words: DataFrame) -> DataFrame:
    """Rows (word, form, root, n, n_near, form_n) for the distinct words of ``words`` (word).

    Words of at least ``LEAST_LENGTH`` letters that occur ``LEAST_COUNT`` times count; ``n`` is how
    often. Two are near if one inserted, deleted or replaced code point makes them equal. The form
    of a word is its most frequent near word (ties: the first in code-point order) if that is
    ``TIMES`` times as frequent, else null; the root is the last form of forms, or the word
    itself. Nulls and short words are left out; without words the result is empty; other
    columns are ignored.
    """
    counted = words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)
    vocabulary = keep_table(spark, counted, "vocabulary")
    pairs = near_pairs(spark, vocabulary)
    both = pairs.select(F.explode(F.array(F.struct("word", F.struct((-F.col("other_n")).alias("minus"), F.col("other").alias("form")).alias("near")),
                                          F.struct(F.col("other").alias("word"), F.struct((-F.col("n")).alias("minus"), F.col("word").alias("form")).alias("near")))).alias("p"))
    best = both.groupBy("p.word").agg(F.count("*").alias("n_near"), F.min("p.near").alias("best"))
    found = vocabulary.join(best, "word", "left").withColumn("stands", -F.col("best.minus") >= TIMES * F.col("n"))
    judged = keep_table(spark, found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                            F.when(F.col("stands"), F.col("best.form")).alias("form"),
                                            F.when(F.col("stands"), -F.col("best.minus")).alias("form_n")), "spellings")
    roots = last_forms(spark, judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
