"""Release, review and regeneration jobs against brute-force statements of their rules."""

from __future__ import annotations

import datetime as dt
import glob
import hashlib
import json
import os

from compare import bag
from scriptorium.operators import ledger
from scriptorium.operators.answers import extractive_generator, whole_window_generator
from scriptorium.operators.curate import upsert_edits
from scriptorium.operators.dataset import release_records
from scriptorium.plans import answers, documents, jobs, records
from scriptorium.session import load_table

TS = dt.datetime(2026, 1, 2, 3, 4, 5)
RECORDS = "qa_id string, instruction string, input string, output string, license string"
EDITS = "edit_id long, qa_id string, instruction string, input string, output string, edited_at timestamp"


def test_release_equals_brute_force(spark, data_root, scratch_dir):
    for folder in ("sf0.01", "odd"):
        base, found = os.path.join(data_root, folder), {}
        rows = [("sheet", (0, r.row_id, ""), r, r.meta) for r in records.import_sheet_records(spark, base, TS).collect()]
        rows += [("entry", (1, r.line_id, ""), r, r.meta) for r in records.accepted_entries(spark, base).collect()]
        rows += [("qa", (2, 0, r.qa_id), r, r) for r in records.curate_qa_edits(spark, base).collect()]
        left = 0
        for origin, order, r, meta in rows:
            texts = [(t or "").strip() for t in (r.instruction, r.input, r.output)]
            if texts[0] and texts[2]:
                left += 1
                tags = [] if origin == "qa" else meta.tags
                found.setdefault("\u001f".join(texts), []).append((order, (*texts, tags, meta.source, meta.license, meta.created_at, origin)))
        want = []
        for content, candidates in found.items():
            md5 = hashlib.md5(content.encode()).hexdigest()
            bucket = int(md5[:6], 16) % 100
            want.append((md5, *min(candidates, key=lambda c: c[0])[1], len(candidates), "train" if bucket < 80 else "valid" if bucket < 90 else "test"))
        got = [tuple(r) for r in records.release_dataset(spark, base, TS).collect()]
        assert bag(got) == bag(want) and sum(r[-2] for r in got) == left > 0
    out = os.path.join(scratch_dir, "release")
    assert jobs.release(spark, base, out, TS) == len(want) == spark.read.json(out).count()
    assert {os.path.basename(p) for p in glob.glob(os.path.join(out, "split=*"))} == {"split=test", "split=train", "split=valid"}


def test_release_groups_by_texts_and_keeps_contents_apart(spark):
    # Made-up candidates for the test: the first three join to one content, as texts hold its separator.
    texts = [("a\u001fb", "c", "d"), ("a", "b\u001fc", "d"), ("a", "b", " c\u001fd"), ("a", "b", "c"), (" a ", "b", "c\n"), ("A", None, "c"), ("A", "", "c"), ("a", "b", " "), (None, "b", "c")]
    rows = [("qa", 2, 0, f"id{9 - i}", *t, None, None, None, None) for i, t in enumerate(texts)]
    rows.append(("sheet", 0, None, "", "a", "b\u001fc", "d", ["t"], "s", "l", "now"))
    found = release_records(spark.createDataFrame(rows, "origin string, rank int, number long, name string, instruction string, input string, output string, "
                                                        "tags array<string>, source string, license string, created_at string"))
    want = [("a", "b\u001fc", "d", ["t"], "s", "l", "now", "sheet", 4), ("a", "b", "c", None, None, None, None, "qa", 2), ("A", "", "c", None, None, None, None, "qa", 2)]
    md5 = [hashlib.md5("\u001f".join(w[:3]).encode()).hexdigest() for w in want]
    columns = ["content_md5", "instruction", "input", "output", "tags", "source", "license", "created_at", "origin", "n"]
    assert bag(found.select(columns).collect()) == bag([(m, *w) for m, w in zip(md5, want, strict=True)])
    moved = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert len(moved) == 1 and "content_md5" not in moved[0]  # the hash is taken of the rows that are left


def test_review_keeps_every_row_and_adds_new_records_once(spark):
    # Made-up records and edits for the test.
    base = spark.createDataFrame([("a", "1", "", "x", "MIT"), ("a", "1", "", "x", "MIT"), ("b", "2", "", "y", None), (None, "3", "", "z", None)], RECORDS)
    edits = spark.createDataFrame([(1, "a", "old", "i", "o", TS), (2, "a", None, "i", "o2", TS), (3, "new", "n", "", None, TS), (4, None, "?", "?", "?", TS)], EDITS)
    once = upsert_edits(base, edits)
    assert bag(once.collect()) == bag([("a", None, "i", "o2", "MIT")] * 2 + [("b", "2", "", "y", None), (None, "3", "", "z", None), ("new", "n", "", None, None)])
    assert bag(upsert_edits(once, edits).collect()) == bag(once.collect())


def test_review_of_a_bucketed_table_moves_only_the_edits(spark, small, scratch_dir):
    names = [f"reviewed_{os.path.basename(scratch_dir).replace('-', '_')}_{i}" for i in range(3)]
    load_table(spark, small, "qa_records").createOrReplaceTempView(names[0])
    edits = load_table(spark, small, "qa_edits")
    for old, new in zip(names, names[1:], strict=False):
        jobs.review_table(edits, old, new, buckets=4, folder=os.path.join(scratch_dir, new))
    assert bag(spark.table(names[2]).collect()) == bag(records.upsert_edits(spark, small).collect())
    small_limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = upsert_edits(spark.table(names[1]), edits)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small_limit)
    assert plan.count("Exchange") == 1


def counting(folder: str, fail: str = "\0"):
    """A model that leaves one file in ``folder`` for each call, and fails for windows that hold ``fail``."""
    os.makedirs(folder)

    def model(text: str):
        import tempfile

        os.close(tempfile.mkstemp(dir=folder)[0])
        if fail in text:
            raise TimeoutError("no answer")
        return whole_window_generator(text)
    return model, lambda: len(os.listdir(folder))


def test_model_is_asked_for_missing_windows_only(spark, small, scratch_dir):
    kept, dataset = os.path.join(scratch_dir, "ledger"), os.path.join(scratch_dir, "dataset")
    model, calls = counting(os.path.join(scratch_dir, "calls"))
    got = answers.generate_missing_answers(spark, small, model, kept, dataset, TS)
    coverage = answers.window_answer_coverage(spark, small).selectExpr("sum(missing + rejected)").first()[0]
    assert got.count() == calls() == coverage > 0  # reading the result calls nothing
    windows = {(r.doc_key + ".md", r.window_text) for r in documents.sliding_windows(spark, small).collect()}
    assert {(r.source_file, r.output) for r in got.collect()} <= windows
    again = answers.generate_missing_answers(spark, small, model, kept, dataset, TS)
    assert again.count() == 0 and calls() == coverage
    assert spark.read.json(dataset).count() == coverage


def test_stopped_and_failed_calls_are_taken_up_again(spark, scratch_dir):
    # Made-up windows and answers for the test: the second has an answer without pairs, received in the future.
    windows = spark.createDataFrame([("d", i, f"text {i}") for i in range(6)], "doc_key string, window_idx int, window_text string")
    late = TS + dt.timedelta(days=900)
    old = spark.createDataFrame([(1, "d", "md", 0, json.dumps({"qa_pairs": [{"instruction": "F", "output": "A"}]}), TS), (2, "d", "md", 1, "{}", late)],
                                "answer_id long, doc_key string, source_format string, window_idx int, content string, received_at timestamp")
    kept = os.path.join(scratch_dir, "ledger")
    failing, calls = counting(os.path.join(scratch_dir, "failing"), fail="text 3")
    assert ledger.answer_missing(spark, windows, old, kept, failing, TS, per_step=2) == calls() == 5
    errors = [r.error for r in ledger.read_ledger(spark, kept).collect() if r.error]
    assert errors == ["TimeoutError: no answer"]
    assert ledger.answer_missing(spark, windows, old, kept, extractive_generator, TS) == 1
    assert ledger.answer_missing(spark, windows, old, kept, extractive_generator, TS) == 0
    assert ledger.read_ledger(spark, kept).count() == 6
