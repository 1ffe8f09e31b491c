"""Queries compared with DuckDB statements that state the same result, on the small
scale tables and on the odd tables (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from compare import bag
from scriptorium.plans import answers, corpus, documents, epub, links, records

CASES = {
    "source_options": (records.source_options, records.SOURCE_OPTIONS_SQL),
    "flag_missing": (records.flag_missing, records.FLAG_MISSING_SQL),
    "missing_summary": (records.missing_summary, records.MISSING_SUMMARY_SQL),
    "source_file_profile": (records.source_file_profile, records.SOURCE_FILE_PROFILE_SQL),
    "dedup_md5": (records.dedup_md5, records.DEDUP_MD5_SQL),
    "split_dataset": (records.split_dataset, records.SPLIT_DATASET_SQL),
    "latest_edits": (records.latest_edits, records.LATEST_EDITS_SQL),
    "upsert_edits": (records.upsert_edits, records.UPSERT_EDITS_SQL),
    "stale_source_files": (records.stale_source_files, records.STALE_SOURCE_FILES_SQL),
    "curate_qa_edits": (records.curate_qa_edits, records.CURATE_QA_EDITS_SQL),
    "metadata_last_wins": (records.metadata_last_wins, records.METADATA_LAST_WINS_SQL),
    "dedup_path": (records.dedup_path, records.DEDUP_PATH_SQL),
    "enrich_metadata": (records.enrich_metadata, records.ENRICH_METADATA_SQL),
    "filter_source": (records.filter_source, records.FILTER_SOURCE_ALL_SQL),
    "strip_text": (records.strip_text, records.STRIP_TEXT_SQL),
    "split_tags": (records.split_tags, records.SPLIT_TAGS_SQL),
    "iso_timestamps": (records.iso_timestamps, records.ISO_TIMESTAMPS_SQL),
    "validate_schema": (records.validate_schema, records.VALIDATE_SCHEMA_SQL),
    "page_records": (records.page_records, records.PAGE_RECORDS_FIRST_SQL),
    "explode_epub": (epub.explode_epub, epub.EXPLODE_EPUB_SQL),
    "join_chapters": (epub.join_chapters, epub.JOIN_CHAPTERS_SQL),
    "redirects": (links.redirects, links.REDIRECTS_SQL),
    "file_md5": (documents.file_md5, documents.FILE_MD5_SQL),
    "path_stem": (documents.path_stem, documents.PATH_STEM_SQL),
    "scan_files": (documents.scan_files, documents.SCAN_MARKDOWN_FILES_SQL),
    "token_usage": (answers.token_usage, answers.TOKEN_USAGE_SQL),
    "vocab_duplicates": (corpus.vocab_duplicates, corpus.VOCAB_DUPLICATES_SQL),
    "load_specials": (corpus.load_specials, corpus.LOAD_SPECIALS_SQL),
    "special_tokens": (corpus.special_tokens, corpus.SPECIAL_TOKENS_SQL),
    "specials_not_atomic": (corpus.specials_not_atomic, corpus.SPECIALS_NOT_ATOMIC_SQL),
}


def duck(folder: str):
    con = duckdb.connect()
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql(spark, data_root, folder, name):
    fn, sql = CASES[name]
    base = os.path.join(data_root, folder)
    got = bag(fn(spark, base).collect())
    want = bag(duck(base).execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
