"""Tokenizer corpus: special-token list, corpus totals and special-token hits."""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.functions.text import decode_lenient, strip, thousands_de
from scriptorium.functions.tokens import pretokenize
from scriptorium.operators.ranking import positions
from scriptorium.operators.windows import word_tokens

MAX_SPECIALS = 10_000
RATIO_LOW, RATIO_HIGH = 0.20, 0.35


def corpus_files(files: DataFrame, root: str = "corpus") -> DataFrame:
    """Files below ``root`` (any depth) ending in '.txt', or the one file that ``root`` names."""
    below = F.col("path").startswith(root.rstrip("/") + "/") & F.col("path").endswith(".txt")
    return files.where(below | (F.col("path") == root))


def corpus_text(files: DataFrame) -> DataFrame:
    """(path, text, n_chars): bytes decoded as UTF-8 with undecodable bytes dropped."""
    t = files.select("path", decode_lenient(F.col("content")).alias("text"))
    return t.withColumn("n_chars", F.length("text").cast("long"))


def _count_pieces(specials: tuple[str, ...]):
    def run(batches):
        for pdf in batches:
            counts: Counter = Counter()
            for content in pdf["content"]:
                text = bytes(content).decode("utf-8", "ignore") if content is not None else ""
                counts.update(p for p, special in pretokenize(text, specials) if not special)
            if counts:  # a table without rows would have no text column
                yield pd.DataFrame({"piece": list(counts), "n": list(counts.values())})
    return run


def corpus_word_counts(files: DataFrame, specials: list[str]) -> DataFrame:
    """(piece, n) over the corpus files' bytes: decode leniently, normalise, pre-tokenise
    and count inside each task, so only (piece, partial count) rows are shuffled."""
    partial = files.select("content").mapInPandas(_count_pieces(tuple(specials)), "piece string, n long")
    return partial.groupBy("piece").agg(F.sum("n").alias("n"))


def load_specials(lines: DataFrame, order: str = "line_no", value: str = "line") -> DataFrame:
    """(pos, token): stripped non-blank lines in file order. The list is a small file."""
    kept = lines.select(order, strip(value).alias("token")).where(F.col("token") != F.lit(""))
    ranked = positions(kept, order, "_p")
    return ranked.select((F.col("_p") - 1).cast("int").alias("pos"), "token")


def unique_specials(specials: DataFrame) -> DataFrame:
    """First occurrence of each token, ids 0.. in that order."""
    first = specials.groupBy("token").agg(F.min("pos").alias("pos"))
    ranked = positions(first, "pos", "_p")
    return ranked.select("token", "pos", (F.col("_p") - 1).cast("int").alias("id"))


def special_list(specials: DataFrame) -> list[str]:
    """The special tokens, ordered by id, as a size-checked driver list (for patterns)."""
    rows = unique_specials(specials).orderBy("id").limit(MAX_SPECIALS + 1).collect()
    if len(rows) > MAX_SPECIALS:
        raise ValueError(f"more than {MAX_SPECIALS} special tokens")
    return [r.token for r in rows]


def special_tokens(specials: DataFrame, catalog: DataFrame) -> DataFrame:
    u = unique_specials(specials)
    return (u.join(catalog.select("token", "category", "surface"), "token", "left")
            .select("token", "id", "category", "surface"))


def specials_pattern(tokens: list[str]) -> str:
    """Alternation of the literal tokens, longest first (Java picks the first that fits)."""
    return "|".join(re.escape(t).replace("\\<", "<").replace("\\>", ">")
                    for t in sorted(set(tokens), key=lambda t: (-len(t), t)))


def _java_quote(t: str) -> str:
    return "\\Q" + t.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def special_hits(texts: DataFrame, tokens: list[str], top: int = 20) -> DataFrame:
    """Top ``top`` specials by non-overlapping occurrences (ties by token), rank 1.."""
    if not tokens:
        return texts.sparkSession.createDataFrame([], "rank int, token string, n bigint")
    alt = "|".join(_java_quote(t) for t in sorted(set(tokens), key=lambda t: (-len(t), t)))
    hits = texts.select(F.explode(F.regexp_extract_all("text", F.lit(f"({alt})"), 1)).alias("token"))
    counts = hits.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.orderBy(F.desc("n"), "token").limit(top)
    return ranked.select(F.row_number().over(Window.orderBy(F.desc("n"), "token")).cast("int").alias("rank"),
                         "token", "n")


def _totals(df: DataFrame, low: float, high: float, *group):
    agg = df.groupBy(*group).agg(F.count(F.lit(1)).alias("files"),
                                 F.coalesce(F.sum("n_chars"), F.lit(0)).cast("long").alias("chars"),
                                 F.coalesce(F.sum(F.size(word_tokens("text"))), F.lit(0)).cast("long").alias("tokens"))
    ratio = F.when(F.col("chars") > 0, F.round(F.col("tokens") / F.col("chars"), 3))
    return (agg.withColumn("ratio", ratio)
            .withColumn("ok", F.when(F.col("ratio").isNotNull(), F.col("ratio").between(low, high))))


def corpus_stats(texts: DataFrame, low: float = RATIO_LOW, high: float = RATIO_HIGH) -> DataFrame:
    """One row: files, chars, word tokens, tokens per char (3 decimals) and the band check."""
    return _totals(texts, low, high).select("files", "chars", "tokens", "ratio", "ok")


def first_files(files: DataFrame, max_files: int | None) -> DataFrame:
    """The first ``max_files`` files by path (None: all), chosen before any content is read."""
    if max_files is None:
        return files
    chosen = files.select("path", "file_id").orderBy("path", "file_id").limit(max_files).select("file_id")
    return files.join(chosen, "file_id", "left_semi")


def corpus_stats_by_topic(texts: DataFrame, low: float = RATIO_LOW, high: float = RATIO_HIGH,
                          root: str = "corpus") -> DataFrame:
    topic = F.regexp_extract("path", f"^{re.escape(root)}/([^/]+)", 1)
    return _totals(texts.withColumn("topic", topic), low, high, "topic").select(
        "topic", "files", "chars", "tokens", "ratio", "ok")


def format_de(texts: DataFrame) -> DataFrame:
    return texts.select("path", "n_chars", thousands_de("n_chars").alias("formatted"))
