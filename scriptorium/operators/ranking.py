"""Global positions of sorted rows without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def positions(df: DataFrame, order: str, name: str = "pos") -> DataFrame:
    """Add the 1-based position of every row in ascending ``order``, computed without
    gathering the rows in one task: a range-partitioned sort, then ``zipWithIndex``,
    which counts the rows of each sorted partition and offsets the next ones."""
    ordered = df.orderBy(order)
    schema = T.StructType(ordered.schema.fields + [T.StructField(name, T.IntegerType(), False)])
    indexed = ordered.rdd.zipWithIndex().map(lambda ri: (*ri[0], ri[1] + 1))
    return df.sparkSession.createDataFrame(indexed, schema)
