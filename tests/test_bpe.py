"""BPE training, encoding and windows against brute-force statements of the same rules."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from scriptorium.functions import tokens as tok
from scriptorium.operators import bpe
from scriptorium.plans import corpus


def brute_merges(words: dict[str, int], n_merges: int) -> list[tuple[str, str]]:
    """One merge at a time: the pair with the largest weighted count, ties to the smaller pair."""
    ws = [(list(w), n) for w, n in words.items()]
    out = []
    for _ in range(n_merges):
        cnt = Counter()
        for sy, n in ws:
            for p in zip(sy, sy[1:]):
                cnt[p] += n
        if not cnt:
            break
        best = min(cnt.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        out.append(best)
        ws = [(bpe.merge_symbols(sy, *best), n) for sy, n in ws]
    return out


def made_up_words(seed: int, n: int = 120, alphabet: str = "abcdeĠ") -> dict[str, int]:
    """Random words with Zipf-like counts, made up for the test."""
    rnd = random.Random(seed)
    words: dict[str, int] = {}
    for i in range(n):
        w = "".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 8)))
        words[w] = words.get(w, 0) + max(1, 400 // (i + 1))
    return words


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_speculation_on_all_words_is_exact(seed):
    words = made_up_words(seed)
    spec = bpe.speculate([(list(w), n) for w, n in words.items()], 60)
    assert spec == brute_merges(words, 60)


@pytest.mark.parametrize("seed,sample", [(4, 1000), (5, 15)])
def test_training_is_exact_whatever_the_sample(spark, seed, sample):
    words = made_up_words(seed, n=60)
    df = spark.createDataFrame(list(words.items()), "piece string, n long")
    res = bpe.train_bpe(df, ["<s>"], vocab_size=1 + len(set("".join(words))) + 25, sample=sample, batch=64)
    assert res.merges == brute_merges(words, len(res.merges))
    assert len(res.vocab) == 1 + len(set("".join(words))) + 25
    assert res.vocab[0] == ("<s>", 0, True)


def test_training_argument_check(spark):
    df = spark.createDataFrame([("ab", 1)], "piece string, n long")
    with pytest.raises(ValueError):
        bpe.train_bpe(df, [], vocab_size=0)


def test_pretokenize_marks_space_and_newline():
    pieces = tok.pretokenize("hallo welt\nzwei  drei", ("<x>",))
    assert [p for p, _ in pieces] == ["Ġhallo", "Ġwelt", "Ċ", "zwei", "Ġ", "Ġdrei"]
    assert tok.pretokenize("", ()) == []
    assert tok.pretokenize("a<x>b", ("<x>",)) == [("Ġa", False), ("<x>", True), ("b", False)]


def test_normalize_keeps_specials():
    assert tok.normalize("ẞ ﬁ <BGH> Ä", ("<BGH>",)) == "ß fi <BGH> ä"


def test_encode_decode_round_trip():
    words = {"Ġhallo": 5, "Ġwelt": 3, "Ġhal": 2}
    merges = brute_merges(words, 20)
    vocab = [("<s>", 0, True)] + [(c, i + 1, False) for i, c in enumerate(sorted(set("".join(words))))]
    for a, b in merges:
        vocab.append((a + b, len(vocab), False))
    ids, back, special = bpe.vocab_maps(vocab)
    ranks = bpe.ranks_from_merges(merges)
    text = "hallo <s> welt"
    pieces = tok.pretokenize(text, ("<s>",))
    out = []
    for p, sp in pieces:
        out += [ids[p]] if sp else [ids[t] for t in bpe._bpe(p, ranks)]
    assert out[0] == ids["Ġhallo"]
    buf = "".join(back[i] for i in out if i not in special)
    assert tok.from_byte_chars(buf).decode("utf-8") == " hallo  welt"


def test_cut_at_pieces():
    pp = [[1, 2], [3], [4, 5, 6], [7], [8, 9]]
    ws = bpe.cut_at_pieces(pp, window=4, stride=2)
    assert [(w["start_tok"], w["n_tok"]) for w in ws] == [(0, 3), (2, 4), (6, 3)]
    assert all(w["ids"] for w in ws)
    assert bpe.cut_at_pieces([], 4, 2) == []
    # a piece longer than the window still forms one window
    assert [(w["start_tok"], w["n_tok"]) for w in bpe.cut_at_pieces([[1, 2, 3, 4, 5]], 2, 1)] == [(0, 5)]


def test_text_that_looks_like_a_special_in_lower_case_stays_text():
    assert tok.pretokenize("<S> a<s>", ("<s>",)) == [("Ġ<", False), ("s", False), (">", False), ("Ġa", False), ("<s>", True)]


@pytest.fixture(scope="module")
def corpus_folder(spark, tmp_path_factory):
    """A small corpus with a vocabulary, made up for the tests."""
    base = str(tmp_path_factory.mktemp("corpus"))
    texts = ["Das Haus, das alte Haus <S> <s> steht.", "", "Das Haus\nsteht  noch 12 Jahre \ufb01x \U0001f600."]
    files = [(i, f"corpus/{i}.txt", t.encode(), len(t.encode()), None) for i, t in enumerate(texts)]
    spark.createDataFrame(files, "file_id long, path string, content binary, length long, modified_at timestamp").write.parquet(f"{base}/source_files.parquet")
    spark.createDataFrame([(0, "<s>"), (1, " "), (2, "<pad>")], "line_no long, line string").write.parquet(f"{base}/token_lines.parquet")
    spark.createDataFrame([("ĠDas", 0), ("ĠHaus", 1), ("ĠHa", 2), ("<s>", 2), ("Ċ", 3)], "token string, id long").write.parquet(f"{base}/vocab.parquet")
    return base


def test_static_check_of_stored_and_trained_vocabularies(spark, corpus_folder):
    got = {r.check: (r.ok, r.detail) for r in corpus.tokenizer_static_check(spark, corpus_folder).collect()}
    # First text: ' Das', ' Haus', ', das alte', ' Haus', ' <S> ', '<s>', ' steht.'; third: ' Das', ' Haus', LF, 26 single characters.
    tokens = (1 + 1 + 10 + 1 + 5 + 1 + 7) + (1 + 1 + 1 + 26)
    assert got["vocab_integrity"] == (False, "2")
    assert got["specials_atomic"] == (False, "<pad>")
    assert got["corpus_ratio"] == (False, f"{tokens / 73:.3f}")
    trained = corpus.trained_tokenizer(spark, corpus_folder, 80)
    got = {r.check: r.ok for r in corpus.tokenizer_static_check(spark, corpus_folder, 0, 1, trained.folder).collect()}
    assert got == {"vocab_integrity": True, "specials_atomic": True, "corpus_ratio": True}


def test_encoded_corpus_uses_the_trained_merges(spark, corpus_folder):
    ids = {r.path: r.ids for r in corpus.encode_corpus(spark, corpus_folder).collect()}
    trained = {t: i for t, i, _ in corpus.trained_tokenizer(spark, corpus_folder).vocab}
    assert ids["corpus/0.txt"][:2] == [trained["Ġdas"], trained["Ġhaus"]] and ids["corpus/0.txt"].count(trained["<s>"]) == 1
    assert ids["corpus/1.txt"] == []
    rows = corpus.decode_roundtrip(spark, corpus_folder).collect()
    assert {r.path: r.n_ids for r in rows} == {k: len(v) for k, v in ids.items()} and all(r.same for r in rows)


def test_fast_training_of_a_small_corpus_is_exact(spark, corpus_folder):
    exact, fast = (corpus.trained_tokenizer(spark, corpus_folder, exact=kind) for kind in (True, False))
    assert fast.merges == exact.merges
    overlap = corpus.vocabulary_overlap(fast.vocab_df(spark), exact.vocab_df(spark)).first()
    assert overlap.n_one == overlap.n_other == len(exact.vocab) and overlap.share == 1


def test_fast_training_with_a_small_sample_stays_close(spark):
    draw = random.Random(4)
    words = sorted({"".join(draw.choice(["ab", "ba", "cad", "e", "fi"]) for _ in range(draw.randrange(1, 6))) for _ in range(900)})
    counts = spark.createDataFrame([(w, 2000 // (i + 1) + 1) for i, w in enumerate(words)], "piece string, n long")
    exact = bpe.train_bpe(counts, [], vocab_size=200)
    fast = bpe.train_bpe(counts, [], vocab_size=200, exact=False, sample=300, fast_batch=50)
    assert bpe.train_bpe(counts, [], vocab_size=200, exact=False).rounds < exact.rounds
    shared = {t for t, *_ in exact.vocab} & {t for t, *_ in fast.vocab}
    assert len(fast.vocab) == 200 and len(shared) > 150


def test_check_of_a_stored_tokenizer(spark, corpus_folder, scratch_dir):
    got = {r.check: (r.ok, r.value) for r in corpus.check_trained_tokenizer(spark, corpus_folder).collect()}
    assert got["vocab_integrity"] == got["specials_atomic"] == (True, 0.0)
    texts, ids = corpus.corpus_texts(spark, corpus_folder), corpus.encode_corpus(spark, corpus_folder)
    ratio = ids.selectExpr("sum(n_ids)").first()[0] / texts.selectExpr("sum(n_chars)").first()[0]
    assert got["corpus_ratio"] == (0.2 <= ratio <= 0.35, ratio)
    # A stored tokenizer with an id used twice and without the specials, checked on one file and on none.
    spark.createDataFrame([("a", 1, False), ("b", 1, False), ("c", 2, False)], "token string, id int, is_special boolean").write.parquet(f"{scratch_dir}/vocab")
    spark.createDataFrame([(0, "a", "b")], "rank int, left string, right string").write.parquet(f"{scratch_dir}/merges")
    one = texts.where("n_chars > 0").first().path
    bad = {r.check: (r.ok, r.value) for r in corpus.check_trained_tokenizer(spark, corpus_folder, scratch_dir, root=one).collect()}
    assert bad["vocab_integrity"] == (False, 1.0) and bad["specials_atomic"][0] is False and bad["corpus_ratio"][1] is not None
    none = {r.check: (r.ok, r.value) for r in corpus.check_trained_tokenizer(spark, corpus_folder, scratch_dir, root="nowhere").collect()}
    assert none["corpus_ratio"] == (None, None)


def test_tasks_of_a_training_round_do_not_follow_the_shuffle_partitions(spark):
    def tasks(rounds: int) -> int:
        spark.sparkContext.setJobGroup(f"training-{rounds}", "training")
        bpe.train_bpe(counts, [], vocab_size=500, batch=8, max_rounds=rounds)
        jobs = spark.sparkContext.statusTracker()
        stages = {s for job in jobs.getJobIdsForGroup(f"training-{rounds}") for s in jobs.getJobInfo(job).stageIds}
        return sum(found.numCompletedTasks for s in stages if (found := jobs.getStageInfo(s)))

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        counts = spark.createDataFrame(list(made_up_words(6).items()), "piece string, n long").groupBy("piece").sum("n").toDF("piece", "n")
        first, third = tasks(1), tasks(3)
        assert (third - first) / 2 < 100
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
