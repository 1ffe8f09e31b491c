"""Answers are generated once per window, from the whole window, and records come from the stored table."""

from __future__ import annotations

import glob
import json
import os

from scriptorium.operators.answers import extractive_generator, generate_answers, payload_of
from scriptorium.plans import jobs


def test_whole_window_is_used():
    text = " ".join(f"Satz {i} steht hier." for i in range(300))
    content, _, _ = extractive_generator(text)
    pairs = json.loads(content[content.index("{"):])["qa_pairs"]
    assert " ".join(p["output"] for p in pairs) == text


def test_failed_call_keeps_its_error(spark):
    def model(text):
        if text == "bad":
            raise ValueError("no answer")
        return "{}", 1, 1

    windows = spark.createDataFrame([("a", "good", 1), ("b", "bad", 2)], "window_id string, window_text string, n int")
    got = {r.window_id: (r.n, r.content, r.error) for r in generate_answers(windows, model, keep=("n",)).collect()}
    assert got == {"a": (1, "{}", None), "b": (2, None, "ValueError: no answer")}


def test_model_is_called_once_per_window(spark, data_root, scratch_dir):
    calls = os.path.join(scratch_dir, "calls")
    os.makedirs(calls)

    def model(text):
        import tempfile

        os.close(tempfile.mkstemp(dir=calls)[0])
        return extractive_generator(text)

    table = os.path.join(scratch_dir, "answers")
    n = jobs.generated_dataset(spark, os.path.join(data_root, "sf0.001"), table, os.path.join(scratch_dir, "dataset"), model)
    windows = spark.read.parquet(table).count()
    assert n > windows > 0 and len(glob.glob(os.path.join(calls, "*"))) == windows


def test_half_an_emoji_is_replaced():
    # Made-up answer with the first half of a surrogate pair only.
    text = '{"qa_pairs": [{"instruction": "a\\ud83d", "input": "", "output": "b\\ud83d\\ude00"}]}'
    assert payload_of(text)["pairs"] == [{"instruction": "a\ufffd", "input": "", "output": "b\U0001f600"}]
