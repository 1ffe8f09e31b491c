"""Named queries over the tokenizer corpus: reading, normalising, pre-tokenising,
counting, checking a vocabulary and reporting corpus statistics.

The corpus is every '.txt' file below 'corpus/' in the file listing. The special-token
list is a small list file; it is read once, checked against a size bound and shipped to
the tasks with the UDFs that need it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions import tokens as tok
from scriptorium.operators import bpe, corpus
from scriptorium.session import load_table, run_folder

MAX_VOCAB = 1_000_000
DETAIL_IDS = 10


def corpus_texts(spark: SparkSession, base: str, root: str = "corpus") -> DataFrame:
    """(path, text, n_chars) of the corpus files, undecodable bytes dropped."""
    return corpus.corpus_text(corpus.corpus_files(load_table(spark, base, "source_files"), root))


def read_corpus_text(spark: SparkSession, base: str) -> DataFrame:
    return corpus_texts(spark, base)


def load_specials(spark: SparkSession, base: str) -> DataFrame:
    return corpus.load_specials(load_table(spark, base, "token_lines"))


def special_list(spark: SparkSession, base: str) -> list[str]:
    return corpus.special_list(load_specials(spark, base))


def special_tokens(spark: SparkSession, base: str) -> DataFrame:
    return corpus.special_tokens(load_specials(spark, base), load_table(spark, base, "token_catalog"))


def normalized(spark: SparkSession, base: str, specials: list[str] | None = None) -> DataFrame:
    sp = special_list(spark, base) if specials is None else specials
    return corpus_texts(spark, base).select("path", tok.normalize_col(F.col("text"), sp).alias("text"))


def normalize_text(spark: SparkSession, base: str) -> DataFrame:
    return normalized(spark, base)


def piece_table(spark: SparkSession, base: str, specials: list[str] | None = None) -> DataFrame:
    """(path, pieces array<struct<piece, special>>) of every corpus file."""
    sp = special_list(spark, base) if specials is None else specials
    return corpus_texts(spark, base).select("path", tok.pieces_col(F.col("text"), sp).alias("pieces"))


def pretokenize(spark: SparkSession, base: str) -> DataFrame:
    p = piece_table(spark, base).select("path", F.posexplode("pieces").alias("pos", "p"))
    return p.select("path", F.col("pos").cast("int").alias("pos"), F.col("p.piece").alias("piece"))


def word_counts(spark: SparkSession, base: str, specials: list[str] | None = None) -> DataFrame:
    sp = special_list(spark, base) if specials is None else specials
    files = corpus.corpus_files(load_table(spark, base, "source_files"))
    return corpus.corpus_word_counts(files, sp)


def pair_counts(spark: SparkSession, base: str) -> DataFrame:
    return bpe.pair_counts_of_pieces(word_counts(spark, base))


def shared_ids(vocab: DataFrame) -> DataFrame:
    """Ids held by two or more tokens, with those tokens in code-point order."""
    g = vocab.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("token")).alias("tokens"))
    return g.where(F.col("n") > 1).select(F.col("id").cast("int").alias("id"), "n", "tokens")


def vocab_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return shared_ids(load_table(spark, base, "vocab"))


def specials_missing(specials: DataFrame, vocab: DataFrame) -> DataFrame:
    """Specials (first listing kept) that are not a token of the vocabulary."""
    found = corpus.unique_specials(specials).join(vocab.select("token"), "token", "left_anti")
    return found.select(F.col("pos").cast("int").alias("pos"), "token")


def specials_not_atomic(spark: SparkSession, base: str) -> DataFrame:
    return specials_missing(load_specials(spark, base), load_table(spark, base, "vocab"))


def corpus_stats(spark: SparkSession, base: str, low: float = corpus.RATIO_LOW,
                 high: float = corpus.RATIO_HIGH) -> DataFrame:
    return corpus.corpus_stats(corpus_texts(spark, base), low, high)


def corpus_stats_capped(spark: SparkSession, base: str, max_files: int | None = 1000,
                        low: float = corpus.RATIO_LOW, high: float = corpus.RATIO_HIGH) -> DataFrame:
    """Corpus totals over the first files by path, as a quick check."""
    files = corpus.first_files(corpus.corpus_files(load_table(spark, base, "source_files")), max_files)
    return corpus.corpus_stats(corpus.corpus_text(files), low, high)


def corpus_stats_by_topic(spark: SparkSession, base: str, low: float = corpus.RATIO_LOW,
                          high: float = corpus.RATIO_HIGH) -> DataFrame:
    return corpus.corpus_stats_by_topic(corpus_texts(spark, base), low, high)


def special_hits(spark: SparkSession, base: str, top: int = 20) -> DataFrame:
    return corpus.special_hits(corpus_texts(spark, base), special_list(spark, base), top)


def format_de(spark: SparkSession, base: str) -> DataFrame:
    return corpus.format_de(corpus_texts(spark, base))


def vocab_tokens(vocab: DataFrame, limit: int = MAX_VOCAB) -> list[str]:
    """The tokens of a vocabulary table, which tasks need whole; more than ``limit`` is an error."""
    rows = vocab.where("token is not null").select("token").limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"vocabulary has more than {limit} tokens")
    return [r.token for r in rows]


def tokenizer_static_check(spark: SparkSession, base: str, low: float = corpus.RATIO_LOW,
                           high: float = corpus.RATIO_HIGH, tokenizer: str | None = None) -> DataFrame:
    """Three checks of a vocabulary: no id used twice, specials are tokens, tokens per character.

    ``tokenizer`` names the folder of a trained tokenizer, whose merges then encode the
    corpus. By default the stored vocabulary is checked; it has no merges, so the longest
    token is taken from the left. Without any text the ratio is null.
    """
    texts = corpus_texts(spark, base)
    if tokenizer:
        trained = bpe.load_trained(spark, tokenizer)
        vocab = trained.vocab_df(spark)
        size = F.size(encoded(tok.pieces_col(F.col("text"), special_list(spark, base)), trained))
    else:
        vocab = load_table(spark, base, "vocab")
        size = bpe.longest_match_size(F.col("text"), vocab_tokens(vocab))
    twice = [str(r.id) for r in shared_ids(vocab).orderBy("id").limit(DETAIL_IDS).collect()]
    missing = [r.token for r in specials_missing(load_specials(spark, base), vocab).orderBy("pos").collect()]
    total = texts.select("n_chars", size.alias("n")).agg(F.sum("n_chars").alias("chars"), F.sum("n").alias("tokens")).first()
    ratio = round(total.tokens / total.chars, 3) if total.chars else None
    rows = [("vocab_integrity", not twice, ", ".join(twice)),
            ("specials_atomic", not missing, ", ".join(missing)),
            ("corpus_ratio", None if ratio is None else low <= ratio <= high, None if ratio is None else f"{ratio:.3f}")]
    return spark.createDataFrame(rows, "check string, ok boolean, detail string")


# ---------------------------------------------------------------- training and its uses

_TRAINED: dict = {}


def forget_trained() -> None:
    """Drop the tokenizers remembered by :func:`trained_tokenizer`, so the next use trains again."""
    _TRAINED.clear()


def trained_tokenizer(spark: SparkSession, base: str, vocab_size: int = 50000,
                      exact: bool = True) -> bpe.TrainedBPE:
    """Train (once per session, folder and setting) a byte-level BPE over the corpus.

    Fails when ``vocab_size`` is not positive or the corpus holds no file. The trained
    vocabulary and ranked merges are written as Parquet tables below the checkpoint root.
    """
    if vocab_size <= 0:
        raise ValueError("vocab_size must be positive")
    files = load_table(spark, base, "source_files").agg(F.count("*"), F.sum("length"), F.max("modified_at"), F.sum("file_id")).first()
    key = (id(spark), base, vocab_size, exact, tuple(files))  # new or changed files train anew
    if key in _TRAINED:
        return _TRAINED[key]
    texts = corpus_texts(spark, base)
    n_files = texts.count()
    if n_files == 0:
        raise ValueError("the corpus has no file")
    sp = special_list(spark, base)
    counts = word_counts(spark, base, sp).persist()
    trained = bpe.train_bpe(counts, sp, vocab_size=vocab_size, exact=exact)
    counts.unpersist()
    trained.corpus_files = n_files
    out = run_folder(spark, "tokenizer")
    trained.vocab_df(spark).write.parquet(f"{out}/vocab")
    trained.merges_df(spark).write.parquet(f"{out}/merges")
    trained.folder = out
    _TRAINED[key] = trained
    return trained


def train_tokenizer(spark: SparkSession, base: str, vocab_size: int = 50000) -> DataFrame:
    """(token, id, is_special): exact byte-level BPE vocabulary of the corpus."""
    return trained_tokenizer(spark, base, vocab_size).vocab_df(spark)


def train_bpe_fast(spark: SparkSession, base: str, vocab_size: int = 50000) -> DataFrame:
    """(token, id, is_special): approximate BPE taking thousands of merges per round."""
    return trained_tokenizer(spark, base, vocab_size, exact=False).vocab_df(spark)


def vocabulary_overlap(one: DataFrame, other: DataFrame) -> DataFrame:
    """How alike two vocabularies are: (n_one, n_other, shared, share), share of all tokens of both."""
    sides = one.select("token", F.lit(1).alias("one"), F.lit(0).alias("other")).unionByName(other.select("token", F.lit(0).alias("one"), F.lit(1).alias("other")))
    held = sides.groupBy("token").agg(F.max("one").alias("one"), F.max("other").alias("other"))
    counts = held.agg(F.sum("one").alias("n_one"), F.sum("other").alias("n_other"), F.sum(F.col("one") * F.col("other")).alias("shared"), F.count("*").alias("all"))
    return counts.select("n_one", "n_other", "shared", (F.col("shared") / F.col("all")).alias("share"))


def check_trained_tokenizer(spark: SparkSession, base: str, tokenizer: str | None = None, root: str = "corpus",
                            low: float = corpus.RATIO_LOW, high: float = corpus.RATIO_HIGH) -> DataFrame:
    """(check, ok, value): ids used twice, specials that aren't one token, and tokens per character.

    ``tokenizer`` is the folder of a stored tokenizer, by default one trained on the corpus now;
    it is read from there. ``root`` names the corpus, a folder or a single file. Without any
    character the ratio and its verdict are null.
    """
    folder = tokenizer or trained_tokenizer(spark, base).folder
    trained, specials = bpe.load_trained(spark, folder), special_list(spark, base)
    pieces = tok.pieces_col(F.col("text"), specials)
    size = F.size(encoded(pieces, trained))
    alone = F.filter(pieces, lambda p: p["special"] | (p["piece"] != tok.to_byte_chars(" ")))  # without the blank put before each text
    shared = shared_ids(trained.vocab_df(spark)).count()
    split = spark.createDataFrame([(t,) for t in specials], "text string").select(F.size(encoded(alone, trained)).alias("n")).where("n != 1").count()
    total = corpus_texts(spark, base, root).select("n_chars", size.alias("n")).agg(F.sum("n_chars").alias("chars"), F.sum("n").alias("tokens")).first()
    ratio = total.tokens / total.chars if total.chars else None
    rows = [("vocab_integrity", shared == 0, float(shared)), ("specials_atomic", split == 0, float(split)),
            ("corpus_ratio", None if ratio is None else low <= ratio <= high, ratio)]
    return spark.createDataFrame(rows, "check string, ok boolean, value double")


def encoded(pieces: Column, trained: bpe.TrainedBPE) -> Column:
    """Ids of a pieces column under a trained tokenizer."""
    ids, _, _ = bpe.vocab_maps(trained.vocab)
    return bpe.encode_col(pieces, bpe.ranks_from_merges(trained.merges), ids, ids.get("<unk>"))


def encode_corpus(spark: SparkSession, base: str, vocab_size: int = 50000) -> DataFrame:
    """Every corpus file as ids of the tokenizer trained on the corpus."""
    trained = trained_tokenizer(spark, base, vocab_size)
    ids = piece_table(spark, base).select("path", encoded(F.col("pieces"), trained).alias("ids"))
    return ids.withColumn("n_ids", F.size("ids").cast("long"))


def decode_roundtrip(spark: SparkSession, base: str, vocab_size: int = 50000) -> DataFrame:
    """Per corpus file: ids of the trained tokenizer and whether decoding them gives the
    normalised text back (the leading space of pre-tokenisation ignored)."""
    trained = trained_tokenizer(spark, base, vocab_size)
    sp = special_list(spark, base)
    _, back, special_ids = bpe.vocab_maps(trained.vocab)
    rows = corpus_texts(spark, base).select("path", tok.normalize_col(F.col("text"), sp).alias("norm"),
                                            encoded(tok.pieces_col(F.col("text"), sp), trained).alias("ids"))
    decoded = bpe.decode_col(F.col("ids"), back, special_ids)
    same = F.when(F.col("norm") == "", F.size("ids") == 0).otherwise(decoded == F.concat(F.lit(" "), "norm"))
    return rows.select("path", F.size("ids").cast("long").alias("n_ids"), same.alias("same"))


def bpe_windows(spark: SparkSession, base: str, window: int = 2048, stride: int = 1024,
                vocab_size: int = 50000) -> DataFrame:
    """Cleaned Markdown documents cut into windows of trained BPE tokens, cut only
    between pre-token pieces, each window decoded back to text."""
    from scriptorium.plans.documents import clean_markdown

    trained = trained_tokenizer(spark, base, vocab_size)
    sp = special_list(spark, base)
    ids, back, special_ids = bpe.vocab_maps(trained.vocab)
    ranks = bpe.ranks_from_merges(trained.merges)
    docs = clean_markdown(spark, base).select(
        "doc_key", tok.pieces_col(F.col("markdown"), sp).alias("pieces"))
    per_piece = docs.select("doc_key", bpe.encode_pieces_col(F.col("pieces"), ranks, ids, ids.get("<unk>")).alias("pp"))
    w = per_piece.select("doc_key", F.posexplode(bpe.piece_windows(F.col("pp"), window, stride)).alias("window_idx", "w"))
    return w.select("doc_key", F.col("window_idx").cast("int").alias("window_idx"),
                    F.col("w.start_tok").alias("start_tok"), F.col("w.n_tok").alias("n_tok"),
                    bpe.decode_col(F.col("w.ids"), back, special_ids).alias("window_text"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statement over the raw vocabulary table that states what ``vocab_duplicates`` returns.

VOCAB_DUPLICATES_SQL = """
SELECT CAST(id AS INTEGER) AS id, count(*) AS n, list_sort(list(token)) AS tokens
FROM vocab GROUP BY id HAVING count(*) > 1"""


def _space_sql() -> str:
    from scriptorium.functions.unicode import python_space_chars

    return "(" + " || ".join(f"chr({ord(c)})" for c in python_space_chars()) + ")"


LOAD_SPECIALS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS INTEGER) AS pos, token
FROM (SELECT line_no, trim(line, {_space_sql()}) AS token FROM token_lines) WHERE token <> ''"""

SPECIAL_TOKENS_SQL = f"""
WITH s AS ({LOAD_SPECIALS_SQL}),
     u AS (SELECT token, min(pos) AS pos FROM s GROUP BY token)
SELECT u.token, CAST(row_number() OVER (ORDER BY u.pos) - 1 AS INTEGER) AS id, c.category, c.surface
FROM u LEFT JOIN token_catalog c ON c.token = u.token"""

SPECIALS_NOT_ATOMIC_SQL = f"""
WITH s AS ({LOAD_SPECIALS_SQL})
SELECT CAST(min(pos) AS INTEGER) AS pos, token FROM s
WHERE token NOT IN (SELECT token FROM vocab) GROUP BY token"""
