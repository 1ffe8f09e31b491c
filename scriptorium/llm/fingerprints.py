"""Fixed-size document fingerprints by one-permutation MinHash, in SQL functions alone."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BINS = 128
BIN_SHIFT = 57  # the highest 7 bits of a 64-bit hash name its bin
LARGEST = (1 << BIN_SHIFT) - 1
BITS = 8
TRIES = 16
RANGE_ROWS, MAX_RANGES = 2_000, 4_096


def _donors() -> list[Column]:
    """For each trial the bin that each bin borrows from: the same for every text."""
    draw = random.Random(BINS)
    return [F.array(*[F.lit(draw.randrange(BINS)) for _ in range(BINS)]) for _ in range(TRIES)]


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with column ``name``: one byte for each of ``BINS`` bins (array<tinyint>).

    Each five-word shingle is hashed once; the hash's high bits choose a bin and each bin
    keeps its least hash: every bin gets one largest hash, all are sorted, and the first
    of each bin stays. An empty bin borrows from the first filled one in an order of
    trial that depends on the bin alone (optimal densification), so equal sets borrow
    alike. Only the low ``BITS`` bits of each are stored. A text of one to four words is one
    shingle. Texts without words, and null texts, are all zero.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    tops = F.array(*[F.lit(((b - BINS // 2) << BIN_SHIFT) | LARGEST) for b in range(BINS)])
    donors = _donors()
    bin_of = lambda h: F.shiftright(h, BIN_SHIFT)
    filled = lambda h: h.bitwiseAND(F.lit(LARGEST)) != LARGEST

    low_bits = lambda h: (h.bitwiseAND(F.lit((1 << BITS) - 1)) - 128).cast("tinyint")  # a tinyint starts at -128

    def borrowed(b: Column) -> Column:
        tries = [F.get("_least", F.get(donor, b)) for donor in donors]
        rest = F.array_min(F.transform("_filled", lambda h: F.struct(F.xxhash64(b, bin_of(h)).alias("order"), h.alias("h"))))
        return F.coalesce(*tries, rest["h"], F.lit(0).cast("long"))

    shingles = F.transform(F.sequence(F.lit(0), F.greatest(F.size("_words") - SHINGLE_WORDS, F.lit(0))),
                           lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(SHINGLE_WORDS)]))
    found = F.when(F.get("_words", F.lit(0)) == "", F.array().cast("array<bigint>")).otherwise(shingles)
    return (docs.withColumn("_words", F.split(F.btrim(value, F.lit(" \t\n\r\f\x0b")), r"\s+"))
            .withColumn("_sorted", F.sort_array(F.concat(found, tops))).drop("_words")
            .withColumn("_least", F.filter("_sorted", lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get("_sorted", i - 1))))).drop("_sorted")
            .withColumn("_filled", F.filter("_least", filled))
            .withColumn("_least", F.transform("_least", lambda h: F.when(filled(h), h)))
            .withColumn(name, F.transform("_least", lambda h, b: low_bits(F.coalesce(h, borrowed(b)))))
            .drop("_least", "_filled"))


def fingerprint_text(fingerprint: str) -> Column:
    """A fingerprint as hexadecimal text, two digits for each bin."""
    digits = F.array(*[F.lit(f"{b:02x}") for b in range(1 << BITS)])
    return F.array_join(F.transform(fingerprint, lambda b: F.get(digits, b.cast("int") + 128)), "")


def likeness(a: str, b: str) -> Column:
    """Estimated share of common shingles, from 0 to 1.

    Bins of unlike texts agree by chance in one of 2^BITS cases; the share of equal bins is
    corrected for that.
    """
    same = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x) / BINS
    chance = 2.0 ** -BITS
    return F.greatest(F.lit(0.0), (same - chance) / (1 - chance))


def with_next_row(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``rows`` with ``next_<column>`` from the next row by ascending ``key``; the first follows the last.

    Keys are cut into ranges of about equal size and each range is sorted by itself. The
    first row of a range is also dealt to the range before it, so no row needs another
    range. Rows with a null key come first; rows of one key stand in the order of ``columns``.
    """
    count = rows.count()
    ranges = min(MAX_RANGES, 1 + count // RANGE_ROWS)
    shares = [i / ranges for i in range(1, ranges)]
    cuts = rows.agg(F.percentile_approx(key, shares, 10 * ranges)).first()[0] if shares else None
    cuts = sorted(set(cuts or []))
    step = 1 + int(len(cuts) ** 0.5)
    if cuts:
        below = lambda bounds: F.coalesce(F.size(F.filter(bounds, lambda cut: cut <= F.col(key))), F.lit(0))
        every = F.array(*[F.lit(c).cast("long") for c in cuts])
        coarse = below(F.array(*[F.lit(c).cast("long") for c in cuts[step - 1::step]]))
        part = coarse * step + below(F.slice(every, coarse * step + 1, F.lit(step)))
        part = F.when(F.col(key).isNull(), 0).otherwise(part)
    else:
        part = F.lit(0)
    firsts = sorted(rows.groupBy(part.alias("part")).agg(F.min(F.struct(key)).alias("first")).collect())  # at most MAX_RANGES rows
    before = {row["part"]: firsts[i - 1]["part"] for i, row in enumerate(firsts)}
    first = {row["part"]: row["first"][0] for row in firsts}
    size = len(cuts) + 1
    first_key = F.get(F.array(*[F.lit(first.get(i)).cast("long") for i in range(size)]), F.col("_own"))
    part_before = F.get(F.array(*[F.lit(before.get(i, 0)) for i in range(size)]), F.col("_own"))
    own, guest = F.struct(F.col("_own").alias("part"), F.lit(0).alias("guest")), F.struct(part_before.alias("part"), F.lit(1).alias("guest"))
    dealt = (rows.withColumn("_own", part)
             .withColumn("_at", F.explode(F.when(F.col(key).eqNullSafe(first_key), F.array(own, guest)).otherwise(F.array(own)))))
    order = Window.partitionBy("_at.part").orderBy("_at.guest", key, *columns)
    return (dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where("_at.guest = 0").drop("_own", "_at"))
