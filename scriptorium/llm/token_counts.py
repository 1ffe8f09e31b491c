"""Token counts of whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.segments import length_table


def token_count(tokenizer_file: str) -> Callable[[Column | str], Column]:
    """A function of a text column: the number of tokens of each whole text.

    The counts are those of the ``tokenizers`` library for ``tokenizer_file`` (a byte-level
    or word-end BPE), without added begin and end tokens; special strings inside a text
    are treated as the library does by default. A null text counts as empty: 0 tokens.
    Only counts leave the Arrow function. Texts are cut at blanks where no token can
    span, and unseen segments are encoded in batches of about equal bytes, so a very
    long text costs no more memory than many short ones.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = length_table(tokenizer_file)
        for texts in batches:
            whole = [text or "" for text in texts.to_pylist()]
            yield pa.array(list(table.counts(whole)), pa.int64())

    return count


def with_token_counts(docs: DataFrame, tokenizer_file: str, text: str = "text", limit: int = 2048) -> DataFrame:
    """``docs`` with n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    Every row gives one row, repeated rows and rows with a null key too; columns of
    these three names are replaced.
    """
    counted = docs.withColumn("n_tokens", token_count(tokenizer_file)(F.col(text)))
    return (counted
            .withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
