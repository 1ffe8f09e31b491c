"""Spelling variants, ranked search and license notices against brute-force statements of their rules."""

from __future__ import annotations

import glob
import math
import os
import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from compare import bag
from scriptorium.llm import lexical_search, license_scan, queries
from scriptorium.llm.lexical_search import search_documents, terms_of
from scriptorium.llm.license_scan import NoticeIndex, license_scanner
from scriptorium.llm.spelling import group_spellings, words_of
from scriptorium.session import load_table


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def expected_spellings(words: list[str]) -> set:
    counts = {w: n for w, n in Counter(words).items() if n >= 2 and len(w) >= 7}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for w, vs in near.items():
        best = min(vs, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_spellings_equal_brute_force(spark):
    draw, words = random.Random(5), []
    for stem in ("aaaaaaa", "abababab", "straßenbau", "éèêëéèê", "zzzzzzzzz"):
        forms = [stem]
        for _ in range(40):
            at, letter = draw.randrange(len(stem)), draw.choice("abzßé")
            forms.append(draw.choice([stem[:at] + stem[at + 1:], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1:]]))
        words += [w for i, w in enumerate(forms) for _ in range(draw.choice([1, 2, 3, 25, 400]) if i else 900)]
    words += ["x" * 3000] * 30 + ["x" * 2999] * 3
    words += ["kettenrad"] * 2 + ["kettenrat"] * 25 + ["kettenrot"] * 400  # a form with a form of its own
    rows = spark.createDataFrame([(w, i) for i, w in enumerate(words)] + [(None, 0), ("kurz", 1)], "word string, n long")
    got = [tuple(r) for r in group_spellings(spark, rows).collect()]
    assert set(got) == expected_spellings(words) and len(got) == len(set(got))
    assert any(form and root != form for _, form, root, *_ in got)


def test_no_words_give_no_spellings(spark):
    assert group_spellings(spark, spark.createDataFrame([], "word string")).count() == 0


def test_words_keep_capitals_beyond_ascii(spark):
    rows = spark.createDataFrame([("Ein ÜBERGANG, x2y",), (None,)], "text string")
    assert [r[0] for r in rows.select(words_of("text")).collect()] == [["ein", "Übergang", "x", "y"], []]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranked_search_equals_reference_sql(spark, data_root, folder):
    base, con = os.path.join(data_root, folder), duckdb.connect()
    for p in glob.glob(os.path.join(base, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    assert bag(queries.best_documents(spark, base).collect()) == bag(con.execute(lexical_search.LEXICAL_SEARCH_SQL).fetchall())


def test_search_over_many_shards_skips_nothing(monkeypatch):
    """Thresholds carried from shard to shard leave the best documents as a full scan finds them."""
    monkeypatch.setattr(lexical_search, "SHARD_DOCS", 100)
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 8)
    draw = np.random.default_rng(3)
    vocabulary = {str(i).encode(): i for i in range(40)}
    texts = [" ".join(str(min(60, int(x))) for x in draw.geometric(0.08, draw.integers(0, 60))) for _ in range(2000)]
    read = lexical_search._read_postings(vocabulary)
    batch = next(read(iter([pa.RecordBatch.from_pydict({"doc": range(2000), "text": texts})])))
    docs, total = sum(bool(t) for t in texts), sum(len(t.split()) for t in texts)
    queries_ = {q: [(int(t), int(draw.integers(1, 5000))) for t in draw.choice(40, 12, replace=False)] for q in range(20)}
    found = next(lexical_search._search(queries_, 40, docs, total, 7)(iter([batch]))).to_pylist()
    want = []
    for q, query in queries_.items():
        scores = []
        for i, text in enumerate(texts):
            tf, norm = Counter(text.split()), 50 + 50 * len(text.split()) * docs // total
            scores.append((-sum(w * (1_000_000_000 * tf[str(t)] // (1000 * tf[str(t)] + 20 * norm)) for t, w in query), i))
        want += [(q, i, -s) for s, i in sorted(scores)[:7] if s]
    assert [(r["item"], r["doc"], r["score"]) for r in found] == want


def test_search_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "Haus am See", "a"), (1, "Haus am See", "b"), (2, None, "c"), (None, "Haus", "d"), (3, "", "e"), (4, "haus", "f")], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(7, "HAUS haus!"), (8, None), (None, "See"), (9, "fehlt")], "item_id long, text string")
    assert [(r.item_id, r["rank"], r.doc_id) for r in search_documents(spark, docs, items).orderBy("rank").collect()] == [(7, 1, 4), (7, 2, 1), (7, 3, 1)]
    assert search_documents(spark, docs.limit(0), items).count() == search_documents(spark, docs, items.limit(0)).count() == 0


def test_notices_are_found_wherever_enough_of_them_stands():
    """The filters drop no block that holds enough of a notice."""
    draw = random.Random(11)
    filler = [f"wort{i}".encode() for i in range(50)] + [b"the", b"license", b"version", b"public"]
    frequency = {word: draw.randrange(1000) for _, notice in license_scan.NOTICES for word in terms_of(notice.encode())}
    index, found = NoticeIndex(license_scan.NOTICES, frequency), 0
    for _ in range(400):
        words = draw.choices(filler, k=draw.randrange(0, 300))
        notice = terms_of(draw.choice(license_scan.NOTICES)[1].encode())
        at = draw.randrange(len(words) + 1)
        words[at:at] = [w for w in notice if draw.random() > draw.choice([0, 0.15, 0.3])]
        want = set()
        for start in range(0, max(1, len(words)), license_scan.BLOCK_WORDS // 2):
            block = set(words[start:start + license_scan.BLOCK_WORDS])
            shares = [(len(s & block) / len(s), len(s & block)) for s in index.sets]
            held = [i for i, (share, _) in enumerate(shares) if share >= license_scan.CONTAINED]
            want |= {index.labels[i] for i in held if not any(shares[j] > shares[i] and len(index.sets[i] & index.sets[j]) >= math.ceil(0.8 * len(index.sets[i])) for j in held)}
        assert index.search(words).keys() == want
        found += bool(want)
    assert found > 200


def test_phrases_and_labels(spark):
    # Made-up texts for the test.
    texts = [(1, "Under the MIT license; under the mit-license. CC BY-NC 4.0"), (2, None), (3, "This work is licensed under the GNU General Public License, version 2."),
             (4, "MIT"), (5, "Licensed under a Creative Commons Attribution 4.0 International License, this work is free")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r.doc_id: tuple(r.found) for r in docs.select("doc_id", license_scanner(docs)("text").alias("found")).collect()}
    assert got[1] == (13, 3, 0, 8, "cc-by-nc,mit", "cc-by-nc,mit", 1.0)
    assert got[2] == (0, 0, None, None, "", "", 0.0) and got[4] == (1, 0, None, None, "", "", 0.0)
    assert got[3][4:6] == ("", "gpl") and got[5][5] == "cc-by" and got[5][6] == 1.0
