"""Functions over Arrow batches hand on small portions, whatever the size of a batch."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scriptorium.functions import html, markdown
from scriptorium.functions import tokens as tok
from scriptorium.functions.batches import portions
from scriptorium.functions.text import decode_lenient
from scriptorium.operators import answers, bpe

TEXT = "ein text mit wörtern " * 500
IDS = {c: i for i, c in enumerate("abcdefghijklmnopqrstuvwxyzĠ")}


def of_batch(function, rows: list, kind: pa.DataType | None = None) -> list[pa.Array]:
    batch = pa.array(rows, kind)
    found = list(function(iter([batch])))
    assert len(found) > 1 and sum(map(len, found)) == len(rows)
    return found


@pytest.fixture()
def plain(monkeypatch):
    """Column functions return the function that tasks run."""
    monkeypatch.setattr(F, "arrow_udf", lambda kind: lambda function: lambda column: function)


def test_portions_keep_all_rows_in_order():
    rows = [None, "a" * 5000, "", *["b" * n for n in range(300)]]
    found = list(portions([pa.array(rows), pa.array([], pa.string())], 2000))
    assert [x for part in found for x in part.to_pylist()] == rows
    assert all(part.nbytes <= 2000 or len(part) == 1 for part in found)


def test_pieces_of_a_large_batch(plain):
    found = of_batch(tok.pieces_col(None, []), [TEXT, None, ""] * 300)
    row, null, empty = found[0].to_pylist()[:3]
    assert [(x["piece"], x["special"]) for x in row] == tok.pretokenize(TEXT) and null == empty == []


def test_ids_of_a_large_batch_and_back(plain):
    pieces = pa.list_(pa.struct([("piece", pa.string()), ("special", pa.bool_())]))
    rows = [[{"piece": "Ġab", "special": False}, {"piece": "c", "special": True}] * 500, None, []] * 300
    found = of_batch(bpe.encode_col(None, {}, IDS, None), rows, pieces)
    assert found[0].to_pylist()[:3] == [[26, 0, 1, 2] * 500, [], []]
    found = of_batch(bpe.encode_pieces_col(None, {}, IDS, None), rows, pieces)
    assert found[0].to_pylist()[:3] == [[[26, 0, 1], [2]] * 500, [], []]
    found = of_batch(bpe.piece_windows(None, 1000, 500), [[[26, 0, 1], [2]] * 500, None] * 300, pa.list_(pa.list_(pa.int32())))
    assert [w["start_tok"] for w in found[0].to_pylist()[0]] == [0, 500, 1000] and found[0].to_pylist()[1] == []
    found = of_batch(bpe.decode_col(None, {i: c for c, i in IDS.items()}, {2}), [[26, 0, 1, 2] * 500, None] * 600, pa.list_(pa.int32()))
    assert found[0].to_pylist()[:2] == [" abc" * 500, None]


@pytest.mark.parametrize("function,row,result", [
    (markdown._tidy, "#Titel\n" + TEXT, "# Titel\n" + TEXT.rstrip() + "\n"),
    (html._to_markdown, f"<h1>Titel</h1><p>{TEXT}</p>", "# Titel\n\n" + TEXT.rstrip() + "\n"),
])
def test_markdown_of_a_large_batch(function, row, result):
    assert of_batch(function.func, [row, None] * 300)[0].to_pylist()[:2] == [result, None]


def test_normal_text_of_a_large_batch(plain):
    assert of_batch(tok.normalize_col(None, []), [TEXT.upper(), None] * 300)[0].to_pylist()[:2] == [TEXT, None]


def test_token_counts_of_a_large_batch(plain):
    found = of_batch(bpe.longest_match_size(None, ["Ġein", "Ġtext", "Ġmit"]), ["ein text mit" + " ein" * 1000, None, ""] * 300)
    assert found[0].to_pylist()[:3] == [1003, 0, 0]


def test_bytes_of_a_large_batch():
    found = of_batch(decode_lenient.func, [b"\xff" + TEXT.encode(), None] * 300)  # a broken byte, made up for the test
    assert found[0].to_pylist()[:2] == [TEXT, None]


def test_generated_answers_of_a_large_batch(spark, monkeypatch):
    windows = spark.createDataFrame([("0", TEXT)], "window_id string, window_text string")
    tasks, frame = [], type(windows)
    mapped = frame.mapInArrow
    monkeypatch.setattr(frame, "mapInArrow", lambda self, function, schema: tasks.append(function) or mapped(self, function, schema))
    answers.generate_answers(windows, answers.whole_window_generator)
    batch = pa.RecordBatch.from_pydict({"window_id": [str(i) for i in range(300)], "window_text": [TEXT] * 300})
    found = list(tasks[0](iter([batch])))
    assert len(found) > 1 and [i for few in found for i in few["window_id"].to_pylist()] == batch["window_id"].to_pylist()


def test_answers_of_a_large_batch():
    found = of_batch(answers._payload.func, ['{"qa_pairs": [{"output": "%s"}]}' % TEXT, None] * 300)  # made up for the test
    assert found[0].to_pylist()[:2] == [{"parsed": True, "pairs": [{"instruction": None, "input": None, "output": TEXT}]}, {"parsed": False, "pairs": None}]


def test_answers_in_portions_keep_the_file_of_their_window(spark, monkeypatch):
    windows = spark.createDataFrame([("a:0", "a", 0, TEXT)], "window_id string, path string, window_idx int, window_text string")
    tasks, frame = [], type(windows)
    mapped = frame.mapInArrow
    monkeypatch.setattr(frame, "mapInArrow", lambda self, function, schema: tasks.append(function) or mapped(self, function, schema))
    answers.generate_answers(windows, answers.whole_window_generator, keep=("path", "window_idx"))
    rows = {"window_id": [f"f{i}:{i}" for i in range(300)], "path": [f"f{i}" for i in range(300)], "window_idx": list(range(300)), "window_text": [f"{i} {TEXT}" for i in range(300)]}
    found = [row for few in tasks[0](iter([pa.RecordBatch.from_pydict(rows)])) if len(few) < 200 for row in few.to_pylist()]
    assert [(r["path"], r["window_idx"]) for r in found] == list(zip(rows["path"], rows["window_idx"], strict=True))
    assert all(f"{r['window_idx']} ein text" in r["content"] and r["window_id"] == f"{r['path']}:{r['window_idx']}" for r in found)
