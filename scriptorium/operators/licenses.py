"""Unknown licenses and sources of QA records, completed from what is known about their document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.text import decode_strict, stem
from scriptorium.operators.dataset import license_of
from scriptorium.operators.metadata import stem_lookup
from scriptorium.schemas import UNKNOWN


def known(column: str) -> Column:
    """The value of ``column``, null where it is empty or 'Unbekannt'."""
    return F.when(~F.col(column).isin("", UNKNOWN), F.col(column))


def licenses_in_texts(files: DataFrame) -> DataFrame:
    """(path, text_license) of the latest Markdown file at each path, null where its text names none.

    Texts are judged where they are read, so only paths and licenses are shuffled.
    """
    found = files.where(F.col("path").endswith(".md")).select("path", "modified_at", "file_id", license_of(decode_strict("content")).alias("found"))
    latest = found.groupBy("path").agg(F.max_by(F.struct(known("found").alias("license")), F.struct("modified_at", "file_id")).alias("last"))
    return latest.select("path", F.col("last.license").alias("text_license"))


def fill_unknown_licenses(records: DataFrame, meta: DataFrame, files: DataFrame) -> DataFrame:
    """``records`` with unknown licenses and sources completed, and with ``license_from``.

    A missing license comes from the document's metadata, else from a license line in its text; a
    missing source from the metadata. Known values and repeated rows stay. ``license_from`` is
    'record', 'metadata', 'text' or 'none'. Both lookups have one row per document, so a document
    with very many records is no burden for them.
    """
    listed = stem_lookup(meta).select(F.col("stem").alias("_stem"), known("license").alias("_license"), known("source").alias("_source"))
    texts = licenses_in_texts(files).withColumnRenamed("path", "_path")
    joined = records.join(listed, stem("source_file") == F.col("_stem"), "left").join(texts, F.col("file_path") == F.col("_path"), "left")
    ways = {"record": known("license"), "metadata": F.col("_license"), "text": F.col("text_license")}
    origin = F.coalesce(*[F.when(value.isNotNull(), F.lit(name)) for name, value in ways.items()], F.lit("none"))
    filled = {"license": F.coalesce(*ways.values(), F.lit(UNKNOWN)), "source": F.coalesce(known("source"), "_source", F.lit(UNKNOWN))}
    return joined.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in records.columns], origin.alias("license_from"))
