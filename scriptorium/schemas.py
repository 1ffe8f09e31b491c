"""Schemas of the records the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

META = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("source", T.StringType()),
    T.StructField("license", T.StringType()),
])

# Instruction record as written to the dataset: texts plus a nested ``meta`` object.
INSTRUCTION_RECORD = T.StructType([
    T.StructField("instruction", T.StringType()),
    T.StructField("input", T.StringType()),
    T.StructField("output", T.StringType()),
    T.StructField("meta", META),
])

# The flat form: the same record with the meta fields at top level.
FLAT_RECORD = T.StructType([
    T.StructField("instruction", T.StringType()),
    T.StructField("input", T.StringType()),
    T.StructField("output", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("source", T.StringType()),
    T.StructField("license", T.StringType()),
])

# A JSON line as typed by hand: nested or flat, so both sets of fields are read.
ENTRY_LINE = T.StructType(FLAT_RECORD.fields + [T.StructField("meta", META)])

QA_PAIR = T.StructType([
    T.StructField("instruction", T.StringType()),
    T.StructField("input", T.StringType()),
    T.StructField("output", T.StringType()),
])

# The JSON object a model answer must contain.
ANSWER_PAYLOAD = T.StructType([T.StructField("qa_pairs", T.ArrayType(QA_PAIR))])

QA_COLUMNS = ["id", "instruction", "input", "output", "source_file", "file_path",
              "file_hash_md5", "created_at", "license", "source"]

QA_RECORD = T.StructType([T.StructField(c, T.StringType()) for c in QA_COLUMNS])

DOCUMENT_METADATA = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("file_hash_md5", T.StringType()),
    T.StructField("num_pages", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("producer", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("license", T.StringType()),
])

IMPORT_REQUIRED = ["instruction", "output", "tags", "source", "license"]
UNKNOWN = "Unbekannt"
