"""Operators for training data on small rows made up for the tests, odd ones among them."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from scriptorium.llm import fingerprints as fp
from scriptorium.llm import near_duplicates as nd
from scriptorium.llm import neighbours
from scriptorium.llm.components import connected_components
from scriptorium.llm.main_text import main_text
from scriptorium.llm.mixing import mix_sources
from scriptorium.llm.near_duplicates import near_duplicate_classes
from scriptorium.llm.neighbours import nearest_neighbours
from scriptorium.llm.packing import best_fit_runs, pack_documents
from scriptorium.llm.quality import fit_quality, marginals, score_texts
from scriptorium.llm.tables import keep_table
from scriptorium.llm.token_counts import with_token_counts
from scriptorium.llm.toxicity import ExampleIndex, word_counts
from scriptorium.llm.urls import judge_urls

DOCS = "doc_id long, text string, source string, n_tokens string"
ODD_TEXTS = [None, "", " ", "a", "two  blanks\t tab \n\n line", "x" * 50_000, "日本 語　テ é é", "<|endoftext|> a<|endoftext|>", "it's 12.5, ok. ok, " * 3000,
             "x İ. y aİ, İİ. b É. ß, ŉ. ǰ, ΐ."]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(5)) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, None if i % 3 else "s", "clash") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", "s", None)], DOCS)


def test_token_counts_equal_the_library(spark, odd_docs, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = with_token_counts(odd_docs, path).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        n = len(library.encode(row.text or "", add_special_tokens=False))
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (n, len((row.text or "").encode()), n > 2048)
    assert with_token_counts(odd_docs.limit(0), path).count() == 0


def test_packing_round_trip(spark, odd_docs, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = pack_documents(spark, odd_docs, path, capacity=64).collect()
    want = []
    for doc in odd_docs.collect():
        ids = [*library.encode(doc.text or "", add_special_tokens=False).ids, 2]
        cuts = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        want += [(doc.doc_id, i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    key = lambda row: tuple(-1 if x is None else x for x in row)
    assert sorted((tuple(r)[:5] for r in rows), key=key) == sorted(want, key=key)
    ends: dict = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)  # no gap, no overlap
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 64
    assert pack_documents(spark, odd_docs.limit(0), path).count() == 0


def test_best_fit_finds_pairs_that_fill_a_sequence():
    runs = best_fit_runs({n: 10 for n in range(1, 100)}, 100)
    sequences = {s for _, _, n, first, _ in runs for s in range(first, first + n)}
    assert len(sequences) == 99 * 10 / 2


def test_mixing_reaches_the_weights(spark):
    rows = [(i, " ".join(words(i, 20)), "big" if i % 10 else "small", None) for i in range(4000)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mix_sources(spark, docs, {"big": 1, "small": 1})
    counts = dict(mixed.groupBy("source").count().collect())
    assert abs(counts["big"] - 2000) < 200 and abs(counts["small"] - 2000) < 250  # five deviations
    first = mixed.select("doc_id", "mix_copy").collect()
    assert first == mix_sources(spark, docs, {"big": 1, "small": 1}).select("doc_id", "mix_copy").collect()
    assert mix_sources(spark, docs.limit(0)).count() == 0


def test_mixing_takes_odd_rows(spark, odd_docs):
    assert mix_sources(spark, odd_docs).columns[:4] == odd_docs.columns
    assert mix_sources(spark, odd_docs, {}).count() == 0
    clash = odd_docs.withColumns({c: F.lit("x") for c in ("mix_source", "mix_copy", "row", "steps", "name", "draw")})
    mixed = mix_sources(spark, clash)
    assert mixed.columns == [c for c in clash.columns if c != "mix_copy"] + ["mix_copy", "mix_order"]
    assert mixed.drop("mix_copy", "mix_order").distinct().count() > 0 and mixed.where("row != 'x' or name != 'x'").count() == 0


def test_near_duplicates(spark):
    base, other = words(1, 200), words(2, 200)
    near = [*base[:100], "changed", *base[101:]]
    shared = [*base[:60], *words(3, 140)]  # a common passage is no near copy
    texts = [" ".join(t) for t in (base, other, near, base, shared)] + ["", None, "short text", "short text", "other text"]
    rows = [(i, t, None, None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[1], (None, "x", None, None)], DOCS)
    got = [(r.doc_id, r.class_id) for r in near_duplicate_classes(spark, docs).collect()]
    assert len(got) == docs.count()
    assert dict(got) == {0: 0, 1: 1, 2: 0, 3: 0, 4: 4, 5: 5, 6: 5, 7: 7, 8: 7, 9: 9, None: None}
    assert near_duplicate_classes(spark, docs.limit(0)).count() == 0


def test_near_duplicates_among_unlike_texts_that_share_a_passage(spark, monkeypatch):
    monkeypatch.setattr(nd, "SMALL_GROUP", 4)  # most groups are large
    passage, texts = words(9, 120), []
    for i in range(60):
        own = words(100 + i, 60)
        texts += [" ".join(passage + own), " ".join([*passage, *own[:-3], "new", "end"])][:1 + i % 2]
    shingles = [nd.text_words(text) for text in texts]
    want = {(i, j) for i, a in enumerate(shingles) for j in range(i) if nd.aligned_similarity(a, shingles[j]) >= nd.SIMILARITY}
    assert len(want) == 30
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.class_id) for r in near_duplicate_classes(spark, docs).collect() if r.doc_id != r.class_id} == want


def test_near_duplicates_are_dropped_by_text(spark):
    one, other, third = (" ".join(words(i, 100)) for i in range(3))
    rows = [(1, one), (1, other), (2, one + " end"), (None, third), (None, third), (None, other), (3, None), (4, "")]
    docs = spark.createDataFrame([(i, text, None, None) for i, text in rows], DOCS)
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text or "") for r in kept.collect()} == {(1, one), (1, other), (None, third), (3, "")} and kept.count() == 4


def test_near_duplicates_whose_sketches_look_unlike(spark):
    base = words(8709, 100)
    texts = [" ".join(base), " ".join([*base[:-10], *words(1008709, 10)])]
    (_, one), (_, other) = map(nd.order_sketches, texts)
    assert (one == other).sum() == 6  # 13 of 16 are expected
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert dict(near_duplicate_classes(spark, docs).collect()) == {0: 0, 1: 0}


def test_near_duplicates_in_large_groups_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(nd, "SMALL_GROUP", 4)
    template, texts = words(9, 160), []
    for i in range(400):  # pairs just similar enough, among texts that share most of their words
        own = words(100 + i, 50)
        texts += [" ".join(template + own), " ".join([*template[:80], "new", *template[81:], *own[:-13], *words(900 + i, 13)])]
    found = [nd.text_words(text) for text in texts]
    want = {(2 * i + 1, 2 * i) for i in range(400)}
    assert all(nd.aligned_similarity(found[i], found[j]) >= nd.SIMILARITY for i, j in want)
    assert nd.aligned_similarity(found[0], found[2]) < nd.SIMILARITY
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.class_id) for r in near_duplicate_classes(spark, docs).collect() if r.doc_id != r.class_id} == want


def test_components(spark):
    chain = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (101, 100), (7, 7), (200, 200), (None, 3)]
    got = dict(connected_components(spark, spark.createDataFrame(chain, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 200: 200}


def test_nearest_vectors_against_all(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(1500, 16))
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0])]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    found: dict = {}
    for row in nearest_neighbours(spark, vectors, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert set(found) == set(range(0, 1500, 100))
    hits = 0
    for q, near in found.items():
        d = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        assert all(v != q and score == pytest.approx(d[v], abs=1e-12) for v, score in near)
        assert [s for _, s in near] == sorted(s for _, s in near)
        hits += len({v for v, _ in near} & set(np.argsort(d)[1:11].tolist()))
    assert hits >= 0.9 * 10 * len(found)
    few = vectors.where("vec_id < 5 or vec_id >= 2000")
    assert nearest_neighbours(spark, few, few.where("vec_id = 0")).count() == 4


def test_nearest_of_repeated_and_equal_vectors(spark):
    x = np.round(np.random.default_rng(5).normal(size=(300, 3)))
    x[50:150] = x[50]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] * 2 + [(None, [1.0, 1.0, 1.0])], "vec_id long, embedding array<double>")
    got = nearest_neighbours(spark, vectors, vectors.where("vec_id % 60 = 0"), count=299).orderBy("query_id", "rank").collect()
    want = []
    for q in (i for i in range(0, 300, 60) if x[i].any()):
        near = sorted((float(np.sqrt(((v - x[q]) ** 2).sum())), i) for i, v in enumerate(x) if i != q and v.any())
        want += [(q, rank, i, score) for rank, (score, i) in enumerate(near, 1)]
    assert [tuple(r) for r in got] == want


def test_vectors_are_stored_once_and_in_their_own_precision(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(neighbours, "keep_table", lambda spark, df, tag: kept.setdefault(tag, keep_table(spark, df, tag)))
    x = np.random.default_rng(8).normal(size=(200, 8)).astype(np.float32)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] * 2, "vec_id long, embedding array<float>")
    got = nearest_neighbours(spark, vectors, vectors.where("vec_id = 7"), count=3).orderBy("rank").collect()
    near = np.sqrt(((x.astype(float) - x[7].astype(float)) ** 2).sum(axis=1))
    assert all(r.score == near[r.vec_id] for r in got) and len(got) == 3
    assert kept["vector-cells"].count() == 200 and dict(kept["vector-cells"].dtypes)["v"] == "array<float>"


@pytest.mark.filterwarnings("ignore:(overflow|invalid value)")
def test_vectors_in_cells_are_ranked_by_exact_distance():
    draw = np.random.default_rng(6)
    base = np.round(draw.normal(size=(400, 4)), 1)
    base[100:250] = base[100]
    cells, visits = draw.integers(0, 6, 400), [(q, c) for q in range(0, 400, 9) for c in (q % 6, (q + 2) % 6, 9)]
    for x in (base, base + 1e9, base * 1e200, base * 1e-170):  # distances beyond a product's precision or range, too
        def table(cell, ids):
            return pa.table({"cell": pa.array(cell, pa.int64()), "id": pa.array(ids, pa.int64()), "v": pa.array(x[ids].tolist(), pa.list_(pa.float64()))})

        stored, asked = table(cells, np.arange(400)), table([c for _, c in visits], [q for q, _ in visits])
        want = []
        for q in range(0, 400, 9):
            near = sorted((float(np.sqrt(((x[i] - x[q]) ** 2).sum())), i) for i in range(400) if i != q and (q, cells[i]) in visits)
            want += [{"query_id": q, "vec_id": i, "score": score} for score, i in near[:7]]
        assert neighbours._nearest_in_part(7)(stored, asked).to_pylist() == want


def test_forward_backward_equals_all_labellings():
    draw = np.random.default_rng(0)
    scores, moves, lines = draw.normal(size=(7, 2)), draw.normal(size=(2, 2)), np.array([3, 0, 4])
    good, _ = marginals(scores, moves, lines)
    for first, n in ((0, 3), (3, 4)):
        total, of_good = 0.0, np.zeros(n)
        for code in range(2 ** n):
            y = [code >> i & 1 for i in range(n)]
            p = np.exp(sum(scores[first + i, s] for i, s in enumerate(y)) + sum(moves[a, b] for a, b in zip(y, y[1:])))
            total += p
            of_good += p * np.array(y)
        assert np.allclose(good[first:first + n], of_good / total)


def test_quality_of_unseen_texts():
    # Made-up good and bad texts: prose, and words followed by signs.
    good = [" ".join(words(i, 40)).capitalize() + ".\n" + " ".join(words(i + 500, 30)) + "." for i in range(60)]
    bad = [" ".join(w + "###" for w in words(i, 60)) for i in range(60)]
    model = fit_quality([*((t, 1) for t in good[:40]), *((t, 0) for t in bad[:40])])
    assert (score_texts(good[40:], model) >= 0.7).all() and (score_texts(bad[40:], model) < 0.7).all()
    assert np.isfinite(score_texts(["", "\n\n", "a"], model)).all()
    assert fit_quality([("a", 1)]) is None


def test_toxic_examples_are_searched_exactly():
    # Made-up texts: "nasty" and "vile" mark the toxic ones.
    toxic = [" ".join([*words(i, 20), ("nasty", "vile")[i % 2], *(["nasty"] * (i % 3))]) for i in range(90)]
    clean = [" ".join(words(i + 1000, 20)) for i in range(90)]
    index = ExampleIndex([*((t, 1) for t in toxic), *((t, 0) for t in clean)], {0: 900, 1: 90})
    assert {t.rstrip("*")[:4] for t in index.terms} == {"nast", "vile"}
    examples = [t for part in (clean, toxic) for t in sorted(part, key=lambda t: zlib.crc32(t.encode()))]
    every = [index.vector(word_counts(t)) for t in examples]
    assert all(abs((weights ** 2).sum() - 1) < 1e-9 for _, weights in every)
    for text in ("so nasty and vile and nasty", toxic[7], clean[3], clean[3] + " nasty", "unknown"):  # all words take part, in toxic texts and others
        places, scores = index.nearest(*index.vector(word_counts(text)))
        query = dict(zip(*index.vector(word_counts(text)), strict=True))
        cosines = np.array([sum(query.get(k, 0) * w for k, w in zip(*v, strict=True)) for v in every])
        want = np.lexsort((np.arange(180), -cosines.round(12)))[:15]
        assert np.allclose(scores, cosines[want])
        assert text not in examples or places[0] == examples.index(text)
    assert index.score(word_counts("a nasty text")) > 0.5 > index.score(word_counts("")) >= 0


def test_toxic_texts_of_a_small_language_are_found():
    # Made-up texts: "nasty" marks toxic ones; in a few others words that begin with "malhechor" do, which clean texts hold once at most.
    def rare(i, count):
        return " ".join([*words(i, 60), *(f"malhechor{end}" for end in words(i + 7000, count))])

    toxic = [*(" ".join([*words(i, 60), "nasty", "nasty"]) for i in range(300)), *(rare(i + 400, 5) for i in range(20))]
    clean = [*(" ".join(words(i + 1000, 60)) for i in range(400)), *(rare(i + 2000, 1) for i in range(10))]
    index = ExampleIndex([*((t, 1) for t in toxic), *((t, 0) for t in clean)], {0: 4100, 1: 320})
    assert index.score(word_counts(rare(5000, 5))) > 0.5 > index.score(word_counts(rare(5001, 1)))


def test_url_verdicts(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [(1, "http://A.Bad.net/x?y", None), (2, "https://fine.com/a", link.format("http://bad.net/z")), (3, "https://fine.com/b", ""),
             (4, "http://good.bad.net/en/1", link.format("https://third.com/")), (5, "https://third.com", link.format("http://bad.net/q")),
             (6, None, None), (7, "no url", None), (7, "no url", None), (8, "http://notbad.network/", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = [("bad.net", "/", "block"), ("good.bad.net", "/en/", "allow")]
    got = [tuple(r) for r in judge_urls(spark, table, rules).orderBy("page_id").collect()]
    assert got == [(1, "a.bad.net", "/x", "bad.net/", "block"), (2, "fine.com", "/a", None, "block"), (3, "fine.com", "/b", None, "allow"),
                   (4, "good.bad.net", "/en/1", "good.bad.net/en/", "allow"), (5, "third.com", "", None, "allow"),
                   (6, "", "", None, "allow"), (7, "", "", None, "allow"), (7, "", "", None, "allow"), (8, "notbad.network", "/", None, "allow")]
    assert judge_urls(spark, table.limit(0), rules).count() == 0


def test_fingerprints_estimate_common_shingles(spark):
    base = words(5, 400)
    texts = [" ".join(base), " ".join(base[:200] + words(6, 200)), " ".join(base), "", None, "one two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = fp.with_next_row(fp.with_fingerprint(docs, "text", "bins"), "doc_id", ["text", "bins"])
    got = rows.select("*", fp.likeness("bins", "next_bins").alias("near")).orderBy("doc_id").collect()
    assert [r.next_text for r in got] == [*texts[1:], texts[0]]
    assert got[0].bins == got[2].bins and got[3].bins == got[4].bins
    assert abs(got[0].near - 196 / 596) < 0.17 and got[2].near < 0.1 and got[3].near == 1.0  # four deviations


def test_next_row_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(fp, "RANGE_ROWS", 10)
    keys = random.Random(2).sample(range(10 ** 9), 500)
    rows = fp.with_next_row(spark.createDataFrame([(k, str(k)) for k in keys], "k long, v string"), "k", ["v"])
    order = sorted(keys)
    assert dict(rows.select("k", F.col("next_v").cast("long")).collect()) == dict(zip(order, [*order[1:], order[0]]))


def test_main_text():
    # Made-up page without article tags, and with end tags left out.
    prose = "This paragraph is long enough to be taken for a part of the article that the page shows. " * 2
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href=/>Home</a></nav><div id="cookie-notice"><p>{prose}</div>
        <div class=text><h1>Title</h1><p>{prose}&amp; more<br>lines<p>A wo<b>r</b>d</div><div class="comments"><p>{prose}</div><script>var x = "<p>";</script><footer>(c)</footer>"""
    assert main_text(page) == f"Title\n\n{prose}& more lines\n\nA word"
    assert main_text("<main>x<article><p>short</article>y</main>") == "short"
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""
    assert main_text("a < b <") == "a < b <"


def test_class_names_count_as_a_whole():
    prose = "Some words of the text. " * 9
    for tag in ('article class="post comments-open"', 'div class="content has-sidebar"', 'section id="ad-free"', 'article id="main-banner"'):
        assert main_text(f"<{tag}><p>{prose}</p></{tag.split()[0]}>") == prose.strip()
    for tag in ('div class="x sidebar"', 'div id="leftSidebar"', 'ul class="ad_box-2"', 'div class="post-comments"'):
        assert main_text(f"<p>{prose}</p><{tag}><p>{prose}</p></{tag.split()[0]}>") == prose.strip()


def test_title_before_the_article_stays():
    prose = "Some words of the text. " * 9
    assert main_text(f"<main><h1>Title</h1><article><p>{prose}</p></article></main>") == f"Title\n\n{prose.strip()}"


@pytest.mark.parametrize("tag", ["article", "div"])
def test_the_distribution_ends_the_text_with_and_without_marks(tag):
    prose, links = "Some words of the text. " * 9, "".join(f'<li><a href="{i}">Another text {i}</a></li>' for i in range(5))
    assert main_text(f"<{tag}><p>{prose}</p><p>Short end.</p><ul>{links}</ul><p>More</p></{tag}>") == f"{prose.strip()}\n\nShort end."


def test_main_text_outside_of_marked_teasers():
    # Made-up page whose article tags mark teasers only.
    prose = " ".join(words(1, 60))
    page = f"<main><h1>Title</h1><p>{prose}<p>{prose}</main><div><article><h2>More</h2></article></div>"
    assert main_text(page) == f"Title\n\n{prose}\n\n{prose}"
