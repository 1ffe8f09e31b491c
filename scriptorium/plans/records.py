"""Named queries over instruction and QA records.

Each takes a session and the folder holding the raw tables (``<name>.parquet``) and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.text import iso_utc, split_tags as split_tags_col, strip
from scriptorium.operators import curate, dataset, records
from scriptorium.operators.licenses import fill_unknown_licenses as fill_op
from scriptorium.operators.metadata import dedup_path as dedup_path_op
from scriptorium.operators.metadata import enrich_metadata as enrich_op
from scriptorium.operators.metadata import metadata_last_wins as last_wins_op
from scriptorium.session import load_table, utc_now


def import_sheet_records(spark: SparkSession, base: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Spreadsheet rows → nested instruction records (see ``operators.records.import_records``)."""
    return records.import_records(load_table(spark, base, "sheet_rows"), run_ts or utc_now())


def require_columns(spark: SparkSession, base: str) -> DataFrame:
    return records.require_columns(load_table(spark, base, "sheet_rows"))


def split_tags(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "sheet_rows").select("row_id", split_tags_col("tags").alias("tags"))


def strip_text(spark: SparkSession, base: str) -> DataFrame:
    cols = ["instruction", "input", "output", "source", "license"]
    return load_table(spark, base, "sheet_rows").select("row_id", *[strip(c).alias(c) for c in cols])


def read_jsonl_skip_bad(spark: SparkSession, base: str) -> DataFrame:
    return records.read_records(load_table(spark, base, "entry_log"))


def flatten_records(spark: SparkSession, base: str) -> DataFrame:
    return records.flatten_records(load_table(spark, base, "entry_log"))


def validate_entries(spark: SparkSession, base: str) -> DataFrame:
    return records.validate_entries(load_table(spark, base, "entry_log"))


def accepted_entries(spark: SparkSession, base: str) -> DataFrame:
    """Batch form of the entry stream: accepted lines as nested records."""
    return records.accepted_entries(records.judge_entries(load_table(spark, base, "entry_log")))


def append_records(spark: SparkSession, base: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    return records.append_records(import_sheet_records(spark, base, run_ts), accepted_entries(spark, base))


def iso_timestamps(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "entry_log").select("line_id", iso_utc("arrived_at").alias("text"))


def filter_source(spark: SparkSession, base: str, f: str = "") -> DataFrame:
    return curate.filter_source(load_table(spark, base, "qa_records"), f)


def flag_missing(spark: SparkSession, base: str) -> DataFrame:
    return curate.flag_missing(load_table(spark, base, "qa_records"))


def missing_summary(spark: SparkSession, base: str) -> DataFrame:
    return curate.missing_summary(load_table(spark, base, "qa_records"))


def source_options(spark: SparkSession, base: str) -> DataFrame:
    return curate.source_options(load_table(spark, base, "qa_records"))


def page_records(spark: SparkSession, base: str, page_size: int = 10, page_number: int = 0,
                 f: str | None = None) -> DataFrame:
    return curate.page_records(load_table(spark, base, "qa_records"), page_size, page_number, f)


def latest_edits(spark: SparkSession, base: str) -> DataFrame:
    return curate.latest_edits(load_table(spark, base, "qa_edits"))


def curate_qa_edits(spark: SparkSession, base: str) -> DataFrame:
    return curate.apply_edits(load_table(spark, base, "qa_records"), load_table(spark, base, "qa_edits"))


def upsert_edits(spark: SparkSession, base: str) -> DataFrame:
    """The whole QA dataset with all reviewed records written back, new ones added."""
    return curate.upsert_edits(load_table(spark, base, "qa_records"), load_table(spark, base, "qa_edits"))


def release_dataset(spark: SparkSession, base: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Sheet records, accepted entries and reviewed QA records as one dataset without duplicates, with splits."""
    found = dataset.release_candidates(import_sheet_records(spark, base, run_ts), accepted_entries(spark, base), curate_qa_edits(spark, base))
    return dataset.release_records(found).select("content_md5", "instruction", "input", "output", "tags", "source", "license", "created_at", "origin", "n", "split")


def stale_source_files(spark: SparkSession, base: str) -> DataFrame:
    """Source files that changed or vanished since QA records were made from them."""
    return dataset.stale_files(load_table(spark, base, "qa_records"), load_table(spark, base, "source_files"))


def source_file_profile(spark: SparkSession, base: str) -> DataFrame:
    return curate.source_file_profile(load_table(spark, base, "qa_records"))


def to_json_drop_nulls(spark: SparkSession, base: str) -> DataFrame:
    return curate.to_json_drop_nulls(load_table(spark, base, "qa_records"))


def dedup_md5(spark: SparkSession, base: str) -> DataFrame:
    return dataset.dedup_md5(load_table(spark, base, "qa_records"))


def split_dataset(spark: SparkSession, base: str) -> DataFrame:
    return dataset.split_dataset(load_table(spark, base, "qa_records")).select(
        "qa_id", "content_md5", "bucket", "split")


def validate_schema(spark: SparkSession, base: str) -> DataFrame:
    return dataset.validate_schema(load_table(spark, base, "qa_records"))


def metadata_last_wins(spark: SparkSession, base: str) -> DataFrame:
    return last_wins_op(load_table(spark, base, "pdf_meta"))


def dedup_path(spark: SparkSession, base: str) -> DataFrame:
    return dedup_path_op(load_table(spark, base, "pdf_meta"))


def enrich_metadata(spark: SparkSession, base: str) -> DataFrame:
    return enrich_op(load_table(spark, base, "qa_records"), load_table(spark, base, "pdf_meta"))


def fill_unknown_licenses(spark: SparkSession, base: str) -> DataFrame:
    """The QA dataset with unknown licenses and sources completed from metadata and license lines."""
    return fill_op(load_table(spark, base, "qa_records"), load_table(spark, base, "pdf_meta"), load_table(spark, base, "source_files"))


def jsonl_roundtrip(spark: SparkSession, base: str, folder: str | None = None,
                    run_ts: _dt.datetime | None = None) -> DataFrame:
    """Write the imported records as JSON lines into ``folder`` (a fresh folder below
    the checkpoint root by default) and read them back with the record schema."""
    from scriptorium.schemas import META
    from scriptorium.session import run_folder
    from scriptorium.sinks.jsonl import read_jsonl, write_jsonl
    from pyspark.sql import types as T

    recs = import_sheet_records(spark, base, run_ts)
    folder = folder or run_folder(spark, "jsonl")
    write_jsonl(recs, folder, mode="overwrite")
    schema = T.StructType([T.StructField("row_id", T.LongType())]
                          + [T.StructField(c, T.StringType()) for c in ("instruction", "input", "output")]
                          + [T.StructField("meta", META)])
    return read_jsonl(spark, folder, schema, mode="FAILFAST")


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("F", "DataFrame", "SparkSession")]


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their names) that
# state what some of the queries above return; the tests compare the two.

def _py_space_sql() -> str:
    """SQL text of the Python white-space characters, for ``trim(x, chars)``."""
    from scriptorium.functions.unicode import python_space_chars

    return "(" + " || ".join(f"chr({ord(c)})" for c in python_space_chars()) + ")"


_WS = _py_space_sql()
_MISSING = f"""
  SELECT *, instruction IS NULL OR trim(instruction, {_WS}) = '' AS mi,
         input IS NULL OR trim(input, {_WS}) = '' AS mn,
         output IS NULL OR trim(output, {_WS}) = '' AS mo
  FROM qa_records"""
_LEVEL = "CASE WHEN mi OR mo THEN 'error' WHEN mn THEN 'warn' ELSE 'ok' END"

SOURCE_OPTIONS_SQL = """
SELECT source_file, CAST(row_number() OVER (ORDER BY source_file) AS INTEGER) AS pos
FROM (SELECT DISTINCT source_file FROM qa_records WHERE source_file IS NOT NULL)"""

FLAG_MISSING_SQL = f"""
SELECT qa_id, CASE WHEN mi THEN 'error' END AS instruction_flag, CASE WHEN mn THEN 'warn' END AS input_flag,
       CASE WHEN mo THEN 'error' END AS output_flag, {_LEVEL} AS level
FROM ({_MISSING})"""

MISSING_SUMMARY_SQL = f"""
SELECT source_file, {_LEVEL} AS level, count(*) AS n FROM ({_MISSING}) GROUP BY ALL"""

SOURCE_FILE_PROFILE_SQL = f"""
SELECT source_file, count(*) AS rows, count(DISTINCT qa_id) AS records,
       count(*) FILTER (WHERE mi OR mo) AS errors,
       count(*) FILTER (WHERE license IS NULL OR license = 'Unbekannt') AS unknown_license,
       avg(length(output)) AS avg_output_chars
FROM ({_MISSING}) GROUP BY source_file"""

_CONTENT_MD5 = ("md5(coalesce(instruction, '') || chr(31) || coalesce(input, '') || chr(31) "
                "|| coalesce(output, ''))")

DEDUP_MD5_SQL = f"""
SELECT {_CONTENT_MD5} AS content_md5, min(qa_id) AS keep_id, count(*) AS n FROM qa_records GROUP BY 1"""

SPLIT_DATASET_SQL = f"""
SELECT qa_id, content_md5, bucket,
       CASE WHEN bucket < 80 THEN 'train' WHEN bucket < 90 THEN 'valid' ELSE 'test' END AS split
FROM (SELECT qa_id, content_md5, CAST(('0x' || substr(content_md5, 1, 6))::BIGINT % 100 AS INTEGER) AS bucket
      FROM (SELECT qa_id, {_CONTENT_MD5} AS content_md5 FROM qa_records))"""

LATEST_EDITS_SQL = """
SELECT qa_id, edit_id, edited_at, n_edits, instruction, input, output
FROM (SELECT *, row_number() OVER (PARTITION BY qa_id ORDER BY edited_at DESC, edit_id DESC) AS rn,
             count(*) OVER (PARTITION BY qa_id) AS n_edits FROM qa_edits)
WHERE rn = 1"""

CURATE_QA_EDITS_SQL = f"""
WITH base AS (SELECT DISTINCT ON (qa_id) * FROM qa_records),
     win AS ({LATEST_EDITS_SQL})
SELECT b.qa_id,
       CASE WHEN w.qa_id IS NULL THEN b.instruction ELSE w.instruction END AS instruction,
       CASE WHEN w.qa_id IS NULL THEN b.input ELSE w.input END AS input,
       CASE WHEN w.qa_id IS NULL THEN b.output ELSE w.output END AS output,
       b.source_file, b.file_path, b.file_hash_md5, b.created_at, b.license, b.source
FROM base b LEFT JOIN win w ON b.qa_id = w.qa_id"""

METADATA_LAST_WINS_SQL = """
SELECT filename, line_id, file_path, file_hash_md5, num_pages, title, author, subject, producer,
       created_at, source, license
FROM (SELECT *, row_number() OVER (PARTITION BY filename ORDER BY line_id DESC) AS rn FROM pdf_meta)
WHERE rn = 1"""

DEDUP_PATH_SQL = """
SELECT file_path, max(line_id) AS line_id, count(*) AS n FROM pdf_meta GROUP BY file_path"""


def _stem_sql(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '^.+\\.[^.]*$') THEN regexp_extract({c}, '^(.+)\\.[^.]*$', 1) ELSE {c} END"


ENRICH_METADATA_SQL = f"""
WITH lw AS ({METADATA_LAST_WINS_SQL}),
     st AS (SELECT *, {_stem_sql('filename')} AS stem FROM lw),
     look AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stem ORDER BY line_id DESC) AS r2 FROM st)
              WHERE r2 = 1)
SELECT r.qa_id, r.source_file,
       CASE WHEN l.license IS NULL OR l.license = '' THEN 'Unbekannt' ELSE l.license END AS license,
       CASE WHEN l.source IS NULL OR l.source = '' THEN 'Unbekannt' ELSE l.source END AS source
FROM qa_records r LEFT JOIN look l ON l.stem = {_stem_sql('r.source_file')}"""

FILTER_SOURCE_ALL_SQL = """
SELECT qa_id, instruction, input, output, source_file, file_path, file_hash_md5, created_at, license, source
FROM qa_records"""

STRIP_TEXT_SQL = f"""
SELECT row_id, trim(instruction, {_WS}) AS instruction, trim(input, {_WS}) AS input,
       trim(output, {_WS}) AS output, trim(source, {_WS}) AS source, trim(license, {_WS}) AS license
FROM sheet_rows"""

SPLIT_TAGS_SQL = f"""
SELECT row_id, list_filter(list_transform(string_split(coalesce(tags, ''), ','), lambda x: trim(x, {_WS})),
                           lambda x: x <> '') AS tags
FROM sheet_rows"""

ISO_TIMESTAMPS_SQL = """
SELECT line_id, strftime(arrived_at, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS text FROM entry_log"""

VALIDATE_SCHEMA_SQL = f"""
WITH r AS (SELECT *, count(*) OVER (PARTITION BY qa_id) AS copies FROM ({_MISSING}))
SELECT qa_id, 'instruction_missing' AS rule FROM r WHERE mi
UNION ALL SELECT qa_id, 'output_missing' FROM r WHERE mo
UNION ALL SELECT qa_id, 'input_null' FROM r WHERE input IS NULL
UNION ALL SELECT qa_id, 'source_file_missing' FROM r WHERE source_file IS NULL OR trim(source_file, {_WS}) = ''
UNION ALL SELECT qa_id, 'created_at_format' FROM r
  WHERE NOT coalesce(regexp_full_match(created_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{6}}[+]00:00'), false)
UNION ALL SELECT qa_id, 'md5_format' FROM r WHERE NOT coalesce(regexp_full_match(file_hash_md5, '[0-9a-f]{{32}}'), false)
UNION ALL SELECT qa_id, 'duplicate_id' FROM r WHERE copies > 1"""

PAGE_RECORDS_FIRST_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY qa_id, created_at, instruction, input, output, source_file, file_path,
                                     file_hash_md5, license, source) AS pos,
         qa_id, instruction, input, output, source_file, file_path, file_hash_md5, created_at, license, source
  FROM qa_records)
WHERE pos <= 10"""

UPSERT_EDITS_SQL = """
WITH win AS (SELECT * FROM qa_edits QUALIFY row_number() OVER (PARTITION BY qa_id ORDER BY edited_at DESC, edit_id DESC) = 1)
SELECT r.qa_id, CASE WHEN w.qa_id IS NULL THEN r.instruction ELSE w.instruction END AS instruction,
       CASE WHEN w.qa_id IS NULL THEN r.input ELSE w.input END AS input,
       CASE WHEN w.qa_id IS NULL THEN r.output ELSE w.output END AS output,
       source_file, file_path, file_hash_md5, created_at, license, source
FROM qa_records r LEFT JOIN win w ON r.qa_id = w.qa_id
UNION ALL
SELECT qa_id, instruction, input, output, NULL, NULL, NULL, NULL, NULL, NULL FROM win
WHERE qa_id NOT IN (SELECT qa_id FROM qa_records WHERE qa_id IS NOT NULL)"""

STALE_SOURCE_FILES_SQL = """
WITH now AS (SELECT path, md5(content) AS current_md5 FROM source_files
             QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) = 1),
     made AS (SELECT file_path, file_hash_md5, count(DISTINCT qa_id) AS records FROM qa_records GROUP BY ALL)
SELECT file_path, file_hash_md5, CASE WHEN current_md5 IS NULL THEN 'missing' ELSE 'changed' END AS status, current_md5, records
FROM made LEFT JOIN now ON file_path = path WHERE current_md5 IS DISTINCT FROM file_hash_md5"""
