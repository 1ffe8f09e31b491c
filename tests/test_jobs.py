"""Write jobs: counts reported, reruns append nothing, splits and snapshots land in folders."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from scriptorium.plans import answers, jobs, records

TS = dt.datetime(2026, 1, 2, 3, 4, 5)


def test_qa_dataset_rerun_appends_nothing(spark, small, scratch_dir):
    ds, rej = os.path.join(scratch_dir, "qa"), os.path.join(scratch_dir, "rejects")
    n = jobs.qa_dataset(spark, small, ds, rej, TS)
    assert n == answers.qa_records(spark, small, TS).count() > 0
    assert jobs.qa_dataset(spark, small, ds, rej, TS) == 0
    assert spark.read.json(ds).count() == n


def test_import_metadata_snapshot_and_splits(spark, small, scratch_dir):
    n = jobs.import_sheet(spark, small, os.path.join(scratch_dir, "sheet"), TS)
    assert n == records.import_sheet_records(spark, small, TS).count()
    assert jobs.metadata_catalog(spark, small, os.path.join(scratch_dir, "meta"), TS) > 0
    snap = os.path.join(scratch_dir, "snap")
    jobs.curated_snapshot(spark, small, snap)
    with pytest.raises(Exception):
        jobs.curated_snapshot(spark, small, snap)
    jobs.dataset_splits(spark, small, os.path.join(scratch_dir, "splits"))
    names = sorted(os.path.basename(p) for p in glob.glob(os.path.join(scratch_dir, "splits", "split=*")))
    assert names == ["split=test", "split=train", "split=valid"]


def test_markdown_store(spark, small, scratch_dir):
    n = jobs.markdown_store(spark, small, os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "export"),
                            os.path.join(scratch_dir, "rejects"))
    files = glob.glob(os.path.join(scratch_dir, "export", "*", "*.md"))
    assert n == len(files) > 0
    assert {os.path.basename(os.path.dirname(p)) for p in files} == {"md", "rtf", "epub"}
