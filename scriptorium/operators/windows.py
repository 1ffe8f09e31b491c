"""Token windows over documents: overlapping slices of a token array, per row.

Window starts are computed with ``sequence``/``filter`` and expanded with ``posexplode``,
so documents are never grouped or shuffled; a long document becomes many rows within the
task that read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.text import _c
from scriptorium.functions.unicode import space_class, word_class

WINDOW = 2048
STRIDE = 1024


def word_token_pattern() -> str:
    """Maximal runs of word characters, or one character that is neither word nor space."""
    w, s = word_class(), space_class()
    return f"(?s)({w}+|(?!{w})(?!{s}).)"


def word_tokens(col) -> Column:
    """Array of word/punctuation tokens of a text (Python's Unicode ``\\w`` and ``\\s``)."""
    return F.regexp_extract_all(F.coalesce(_c(col), F.lit("")), F.lit(word_token_pattern()), 1)


def window_starts(n: Column, window: int, stride: int) -> Column:
    """Starts 0, S, 2S, … below n, stopping after the first window that reaches the end."""
    if window <= 0 or stride <= 0:
        raise ValueError("window and stride must be positive")
    seq = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)), F.lit(stride))
    starts = F.filter(seq, lambda x: (x == 0) | (x - stride + window < n))
    return F.when(n > 0, starts).otherwise(F.array().cast("array<int>"))


def sliding_windows(docs: DataFrame, tokens: str = "tokens", window: int = WINDOW,
                    stride: int = STRIDE, key: str = "doc_key", joiner: str = " ") -> DataFrame:
    """(key, window_idx, start_tok, n_tok, window_text) for every window of every document."""
    n = F.size(tokens)
    # Slice before exploding, so a window row carries its own tokens, not the document's.
    cut = F.transform(window_starts(n, window, stride),
                      lambda s: F.struct(s.alias("start_tok"), F.slice(F.col(tokens), s + 1, window).alias("toks")))
    e = docs.select(key, F.posexplode(cut).alias("window_idx", "w"))
    return e.select(key, F.col("window_idx").cast("int"), F.col("w.start_tok").cast("int").alias("start_tok"),
                    F.size("w.toks").cast("int").alias("n_tok"),
                    F.array_join("w.toks", joiner).alias("window_text"))


def windows_per_doc(docs: DataFrame, tokens: str = "tokens", window: int = WINDOW,
                    stride: int = STRIDE, key: str = "doc_key") -> DataFrame:
    """Tokens and windows per document, documents without tokens included with zero."""
    n = F.size(tokens)
    return docs.select(key, n.cast("long").alias("n_tokens"),
                       F.size(window_starts(n, window, stride)).cast("long").alias("n_windows"))
