"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a document is kept for measuring: crc32 of its id as text falls in ``part`` of ``parts``."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, outside: Column, per_label: int,
                    text: str = "text", key: str = "doc_id") -> list[tuple[str, int]]:
    """Up to ``per_label`` (text, label) pairs of each label from documents not in ``outside``.

    Documents are taken in order of a hash of their id, so the choice doesn't depend on how
    the tables are stored. Null labels and texts, and rows without an id, are left out.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull() & ~outside).select(key, F.col(label).cast("int").alias("label"))
    order = F.xxhash64(F.lit(label), key)
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(order, key).limit(per_label)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = docs.select(key, text).join(F.broadcast(chosen), key).where(F.col(text).isNotNull())  # 2 * per_label rows at most
    return sorted({(row[text], row["label"]) for row in rows.collect()})
