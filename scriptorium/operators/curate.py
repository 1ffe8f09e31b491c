"""Review and curation of the QA dataset: search, flags, paging, edits, profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.functions.text import is_blank
from scriptorium.operators.ranking import positions

PAGE_SIZES = (10, 25, 50, 100)


def source_matches(f: str | None, col: str = "source_file") -> Column:
    """Case-insensitive substring test; empty search keeps all, null never matches."""
    if not f:
        return F.lit(True)
    return F.coalesce(F.lower(F.col(col)).contains(f.lower()), F.lit(False))


def filter_source(records: DataFrame, f: str | None) -> DataFrame:
    return records.where(source_matches(f))


def _level() -> Column:
    err = is_blank("instruction") | is_blank("output")
    return F.when(err, F.lit("error")).when(is_blank("input"), F.lit("warn")).otherwise(F.lit("ok"))


def flag_missing(records: DataFrame, key: str = "qa_id") -> DataFrame:
    """Per record: 'error' flags for missing instruction/output, 'warn' for missing input."""
    return records.select(
        key,
        F.when(is_blank("instruction"), F.lit("error")).alias("instruction_flag"),
        F.when(is_blank("input"), F.lit("warn")).alias("input_flag"),
        F.when(is_blank("output"), F.lit("error")).alias("output_flag"),
        _level().alias("level"))


def missing_summary(records: DataFrame) -> DataFrame:
    """Rows per (source_file, level); a partial count per map task before the shuffle."""
    return records.groupBy("source_file", _level().alias("level")).agg(F.count(F.lit(1)).alias("n"))


def source_options(records: DataFrame) -> DataFrame:
    """Distinct non-null source files with their 1-based position in code-point order."""
    names = records.where(F.col("source_file").isNotNull()).select("source_file").distinct()
    return positions(names, "source_file")


def page_records(records: DataFrame, page_size: int = 10, page_number: int = 0,
                 f: str | None = None) -> DataFrame:
    """One review page: filter, order by (qa_id, created_at), rows of the requested page.

    Only ``page_size * (page_number + 1)`` rows are ever sorted: Spark runs it as a
    top-k per partition (``TakeOrderedAndProject``), not a full sort.
    """
    if page_size not in PAGE_SIZES:
        raise ValueError(f"page_size must be one of {PAGE_SIZES}")
    if page_number < 0:
        raise ValueError("page_number starts at 0")
    cols = records.columns
    first = page_size * page_number
    top = (filter_source(records, f)
           .orderBy("qa_id", "created_at", *[c for c in cols if c not in ("qa_id", "created_at")])
           .limit(first + page_size))
    w = Window.orderBy("qa_id", "created_at", *[c for c in cols if c not in ("qa_id", "created_at")])
    return (top.withColumn("pos", F.row_number().over(w).cast("long"))
            .where(F.col("pos") > first).select("pos", *cols))


def latest_edits(edits: DataFrame) -> DataFrame:
    """Winning edit per qa_id: latest edited_at, ties to the larger edit_id.

    ``max_by`` over a struct key aggregates partially on the map side, so a record with
    thousands of edits never gathers them in one place.
    """
    key = F.struct("edited_at", "edit_id")
    win = F.max_by(F.struct("edit_id", "edited_at", "instruction", "input", "output"), key)
    return (edits.groupBy("qa_id")
            .agg(win.alias("w"), F.count(F.lit(1)).alias("n_edits"))
            .select("qa_id", "w.edit_id", "w.edited_at", "n_edits",
                    "w.instruction", "w.input", "w.output"))


def distinct_records(records: DataFrame, key: str = "qa_id") -> DataFrame:
    """One row per key; repeated rows of a key are copies, so any one will do."""
    return records.dropDuplicates([key])


def apply_edits(records: DataFrame, edits: DataFrame, key: str = "qa_id") -> DataFrame:
    """Keyed upsert of the winning edits onto the deduplicated records.

    Edited records take instruction, input and output from the edit (nulls included);
    edits of unknown ids are ignored; every other record is unchanged.
    """
    base = distinct_records(records, key)
    win = latest_edits(edits).select(
        F.col("qa_id").alias("_k"), F.lit(True).alias("_edited"),
        F.col("instruction").alias("_i"), F.col("input").alias("_in"), F.col("output").alias("_o"))
    j = base.join(win, base[key] == win["_k"], "left")
    out = []
    for c in records.columns:
        if c in ("instruction", "input", "output"):
            src = {"instruction": "_i", "input": "_in", "output": "_o"}[c]
            out.append(F.when(F.col("_edited"), F.col(src)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def upsert_edits(records: DataFrame, edits: DataFrame, key: str = "qa_id") -> DataFrame:
    """Every row of ``records`` with its review, and reviewed records that are new.

    A reviewed id takes instruction, input and output from its winning edit, nulls included,
    in each of its rows. An edit whose id no row has is added as one row, null in the columns
    that edits lack. All other rows stay, repeated ones too. Edits without an id are ignored.
    One full join on the id does it all; rows stored in buckets of the id aren't shuffled.
    """
    win = latest_edits(edits.where(F.col("qa_id").isNotNull())).select(
        F.col("qa_id").alias("_id"), F.struct("instruction", "input", "output").alias("_new"))
    joined = records.join(win, records[key] == win["_id"], "full_outer")
    edited = F.col("_id").isNotNull()
    return joined.select(*[
        F.coalesce(key, "_id").alias(c) if c == key
        else F.when(edited, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in ("instruction", "input", "output")
        else F.col(c) for c in records.columns])


def source_file_profile(records: DataFrame) -> DataFrame:
    """Per source file: rows, distinct records, error rows, unknown licenses, mean output
    length.

    The table is skewed (one file can hold a large share of all rows). Distinct records
    are counted in two aggregation steps keyed by (source_file, qa_id) first, so the hot
    file's ids are spread over all shuffle partitions instead of one task's hash set.
    """
    err = (_level() == F.lit("error")).cast("long")
    unknown = (F.col("license").isNull() | (F.col("license") == F.lit("Unbekannt"))).cast("long")
    per_id = (records.groupBy("source_file", "qa_id")
              .agg(F.count(F.lit(1)).alias("rows"), F.sum(err).alias("errors"),
                   F.sum(unknown).alias("unknown_license"),
                   F.sum(F.length("output")).alias("chars"),
                   F.count("output").alias("outputs")))
    return (per_id.groupBy("source_file")
            .agg(F.sum("rows").alias("rows"), F.count("qa_id").alias("records"),
                 F.sum("errors").alias("errors"), F.sum("unknown_license").alias("unknown_license"),
                 F.sum("chars").alias("chars"), F.sum("outputs").alias("outputs"))
            .select("source_file", "rows", "records", "errors", "unknown_license",
                    F.when(F.col("outputs") > 0, F.col("chars") / F.col("outputs")).alias("avg_output_chars")))


def to_json_drop_nulls(records: DataFrame, key: str = "qa_id") -> DataFrame:
    """Each row as one JSON object of its non-null columns (empty strings kept)."""
    return records.select(key, F.to_json(F.struct(*records.columns),
                                         {"ignoreNullFields": "true"}).alias("json"))
