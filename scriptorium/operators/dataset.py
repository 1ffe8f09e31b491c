"""Dataset hygiene: content dedup, deterministic splits, rule checks, license detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.text import SEPARATOR, _c, content_hash, is_blank, strip
from scriptorium.schemas import UNKNOWN


def with_content_md5(records: DataFrame) -> DataFrame:
    return records.withColumn("content_md5", content_hash("instruction", "input", "output"))


def dedup_md5(records: DataFrame, key: str = "qa_id") -> DataFrame:
    """One row per distinct content (instruction, input, output): smallest id and count.

    A hot content hash (a text repeated millions of times) is reduced by the map-side
    partial aggregate before the shuffle.
    """
    return (with_content_md5(records).groupBy("content_md5")
            .agg(F.min(key).alias("keep_id"), F.count(F.lit(1)).alias("n")))


def with_split(hashed: DataFrame, train: float = 0.8, valid: float = 0.1) -> DataFrame:
    """Add ``bucket`` and ``split`` by ``content_md5``, so equal content always lands in the same split.

    bucket = first 6 hex digits of the content MD5 mod 100; train below ``train*100``,
    valid below ``(train+valid)*100``, test above. No shuffle.
    """
    if not (0 <= train <= 1 and 0 <= valid <= 1 and train + valid <= 1):
        raise ValueError("fractions must lie in [0, 1] and sum to at most 1")
    bucket = (F.conv(F.substring("content_md5", 1, 6), 16, 10).cast("long") % 100).cast("int")
    t, v = int(round(train * 100)), int(round((train + valid) * 100))
    split = F.when(F.col("bucket") < t, F.lit("train")).when(F.col("bucket") < v, F.lit("valid")).otherwise(F.lit("test"))
    return hashed.withColumn("bucket", bucket).withColumn("split", split)


def split_dataset(records: DataFrame, train: float = 0.8, valid: float = 0.1) -> DataFrame:
    """Deterministic split of QA records by their content (see :func:`with_split`)."""
    return with_split(with_content_md5(records), train, valid)


def release_candidates(sheet: DataFrame, entries: DataFrame, records: DataFrame) -> DataFrame:
    """Sheet records, accepted entries and QA records in one flat form, in the order in which they are preferred.

    ``rank`` orders the three kinds, ``number`` and ``name`` the records of one kind.
    """
    def nested(rows: DataFrame, origin: str, rank: int, key: str) -> DataFrame:
        return rows.select(F.lit(origin).alias("origin"), F.lit(rank).alias("rank"), F.col(key).cast("long").alias("number"), F.lit("").alias("name"),
                           "instruction", "input", "output", "meta.tags", "meta.source", "meta.license", "meta.created_at")

    reviewed = records.select(F.lit("qa").alias("origin"), F.lit(2).alias("rank"), F.lit(0).cast("long").alias("number"), F.col("qa_id").alias("name"),
                              "instruction", "input", "output", F.array().cast("array<string>").alias("tags"), "source", "license", "created_at")
    return nested(sheet, "sheet", 0, "row_id").unionByName(nested(entries, "entry", 1, "line_id")).unionByName(reviewed)


def release_records(candidates: DataFrame, train: float = 0.8, valid: float = 0.1) -> DataFrame:
    """One row for each distinct content of ``candidates``, with its number of candidates and its split.

    Texts are stripped first; candidates without instruction or output are left out. Other
    columns come from the preferred candidate. Copies are reduced before the shuffle, so a text
    repeated very often is no burden for one task. Rows are grouped by the texts themselves, and
    the hash is worked out for those that are left, so it isn't moved.
    """
    texts = {c: strip(c) for c in ("instruction", "input", "output")} | {"input": F.coalesce(strip("input"), F.lit(""))}
    whole = candidates.withColumns(texts).where((F.col("instruction") != "") & (F.col("output") != ""))
    # Texts that hold the separator of a content may join to the same one as others, so they are grouped by its hash.
    unclear = F.concat(*texts).contains(SEPARATOR)
    key = [F.when(~unclear, F.col(c)).alias(c) for c in texts] + [F.when(unclear, content_hash(*texts)).alias("hash")]
    rows = whole.select(*key, F.when(unclear, F.struct(*texts)).alias("texts"), "tags", "source", "license", "created_at", "origin", "rank", "number", "name")
    kept = F.struct("texts", "tags", "source", "license", "created_at", "origin")
    one = rows.groupBy(*texts, "hash").agg(F.min_by(kept, F.struct("rank", "number", "name")).alias("one"), F.count("*").alias("n"))
    found = one.select(*[F.coalesce(F.col(f"one.texts.{c}"), F.col(c)).alias(c) for c in texts], "one.*", "n").drop("texts")
    return with_split(with_content_md5(found), train, valid).drop("bucket")


def stale_files(records: DataFrame, files: DataFrame) -> DataFrame:
    """(file_path, file_hash_md5) of QA records whose file has changed or is missing, with their number of records.

    Of several files at one path the latest counts, ties to the larger file_id. Repeated rows of
    a qa_id count once: they are reduced by (file, qa_id) first, which spreads a file with
    very many records over all tasks.
    """
    made = (records.groupBy("file_path", "file_hash_md5", "qa_id").count()
            .groupBy("file_path", "file_hash_md5").agg(F.count("qa_id").alias("records")))
    now = current_files(files).select(F.col("path").alias("file_path"), F.md5("content").alias("current_md5"))
    status = F.when(F.col("current_md5").isNull(), F.lit("missing")).when(~F.col("current_md5").eqNullSafe(F.col("file_hash_md5")), F.lit("changed"))
    return (made.join(now, "file_path", "left").withColumn("status", status).where("status is not null")
            .select("file_path", "file_hash_md5", "status", "current_md5", "records"))


def current_files(files: DataFrame) -> DataFrame:
    """The latest file of each path; the choice is made without the files' contents."""
    last = files.groupBy("path").agg(F.max_by("file_id", F.struct("modified_at", "file_id")).alias("file_id")).select("file_id")
    return files.join(last, "file_id", "left_semi")


ISO_MICROS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}\+00:00\z"


def validate_schema(records: DataFrame, key: str = "qa_id") -> DataFrame:
    """(qa_id, rule) for every rule a row violates.

    All rules but duplicate_id are judged where a row is read. That one needs the count per
    id, so only ids and the rules already violated are shuffled, no texts.
    """
    rules = [
        ("instruction_missing", is_blank("instruction")),
        ("output_missing", is_blank("output")),
        ("input_null", F.col("input").isNull()),
        ("source_file_missing", is_blank("source_file")),
        ("created_at_format", ~F.coalesce(F.col("created_at").rlike(ISO_MICROS), F.lit(False))),
        ("md5_format", ~F.coalesce(F.col("file_hash_md5").rlike(r"^[0-9a-f]{32}\z"), F.lit(False))),
    ]
    hits = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    judged = records.select(key, hits.alias("rules"))
    ids = records.groupBy(key).agg((F.count(F.lit(1)) > 1).alias("again"))
    repeated = F.when(F.col("again"), F.array(F.lit("duplicate_id"))).otherwise(F.array().cast("array<string>"))
    return judged.join(ids, key, "left").select(key, F.explode(F.concat("rules", repeated)).alias("rule"))


def _sep() -> str:
    return "[ -]"


def license_of(col) -> Column:
    """License id detected from license lines, first rule that holds, else 'Unbekannt'.

    Letters compare without case; ``sep`` is one space or '-'.
    """
    t = F.lower(_c(col))
    s = _sep()
    rules = [
        ("CC-BY-SA-4.0", t.rlike(f"cc{s}by{s}sa{s}4\\.0")),
        ("CC-BY-NC-4.0", t.rlike("(?m)creative commons[^\\n]*nicht kommerziell") | t.rlike(f"cc{s}by{s}nc{s}4\\.0")),
        ("Apache-2.0", t.rlike("(?m)apache license[^\\n]*2\\.0")),
        ("MIT", t.contains("mit license") | t.contains("spdx-license-identifier: mit")),
        ("GPL-3.0", t.rlike(f"gpl(?:{s})?3(?![0-9])")),
    ]
    out = F.lit(UNKNOWN)
    for name, cond in reversed(rules):
        out = F.when(cond, F.lit(name)).otherwise(out)
    return out
