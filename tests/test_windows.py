"""Token windows against the loop that defines them."""

from __future__ import annotations

import pytest

from scriptorium.operators import windows
from scriptorium.plans import documents


def loop_windows(n: int, w: int, s: int) -> list[tuple[int, int]]:
    out, start = [], 0
    while start < n:
        out.append((start, min(w, n - start)))
        if start + w >= n:
            break
        start += s
    return out


@pytest.mark.parametrize("w,s", [(4, 2), (3, 3), (2, 5), (5, 1), (1, 1)])
def test_window_starts_equal_the_loop(spark, w, s):
    rows = [(f"d{n}", [str(i) for i in range(n)]) for n in range(0, 13)]
    df = spark.createDataFrame(rows, "doc_key string, tokens array<string>")
    got = {}
    for r in windows.sliding_windows(df, window=w, stride=s).collect():
        got.setdefault(r.doc_key, []).append((r.window_idx, r.start_tok, r.n_tok, r.window_text))
    for key, toks in rows:
        want = [(k, st, m, " ".join(toks[st:st + m])) for k, (st, m) in enumerate(loop_windows(len(toks), w, s))]
        assert sorted(got.get(key, [])) == want
    counts = {r.doc_key: (r.n_tokens, r.n_windows) for r in windows.windows_per_doc(df, window=w, stride=s).collect()}
    assert counts == {k: (len(t), len(loop_windows(len(t), w, s))) for k, t in rows}


def test_every_token_lies_in_a_window(spark, small):
    toks = {r.doc_key: r.tokens for r in documents.tokenized_docs(spark, small).collect()}
    cover = {}
    for r in documents.sliding_windows(spark, small, window=64, stride=32).collect():
        cover[r.doc_key] = max(cover.get(r.doc_key, 0), r.start_tok + r.n_tok)
    for k, t in toks.items():
        assert cover.get(k, 0) == len(t)
