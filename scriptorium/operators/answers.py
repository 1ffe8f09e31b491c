"""Model answers → QA records: latest retry, JSON extraction, rejects, ids, enrichment."""

from __future__ import annotations

import datetime as _dt
import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.functions.batches import mapped, portions
from scriptorium.functions.text import iso_literal
from scriptorium.operators.metadata import stem_lookup
from scriptorium.schemas import ANSWER_PAYLOAD, QA_COLUMNS, UNKNOWN

MARKDOWN_FOLDER = "data/markdown"
ID_SEPARATOR = "\u001f"


def latest_answers(answers: DataFrame) -> DataFrame:
    """Of retried windows (same doc_key, source_format, window_idx) keep the answer
    received last; ties go to the larger answer_id. Aggregated with ``max_by`` so the
    partial aggregate keeps one row per window and map task before the shuffle."""
    keys = ["doc_key", "source_format", "window_idx"]
    rest = [c for c in answers.columns if c not in keys]
    return (answers.groupBy(*keys)
            .agg(F.max_by(F.struct(*rest), F.struct("received_at", "answer_id")).alias("a"))
            .select(*keys, *[F.col(f"a.{c}").alias(c) for c in rest]))


def json_part(content: Column) -> Column:
    """Delete every <think>…</think> span, then take first '{' … last '}' ('' if none)."""
    no_think = F.regexp_replace(content, r"(?s)<think>.*?</think>", "")
    return F.regexp_extract(no_think, r"(?s)\{.*\}", 0)


PAYLOAD = T.StructType([T.StructField("parsed", T.BooleanType()),
                        T.StructField("pairs", ANSWER_PAYLOAD["qa_pairs"].dataType)])


def json_text(v):
    """A string whose lone surrogates, such as half an emoji, are replaced by U+FFFD; else null."""
    return v.encode("utf-16", "surrogatepass").decode("utf-16", "replace") if isinstance(v, str) else None


def refuse_constant(name: str):
    """NaN and Infinity are not JSON."""
    raise ValueError(name)


def payload_of(js: str | None) -> dict:
    """Parse the sliced answer text as exactly one JSON object (trailing text is an
    error) and return its qa_pairs with string fields; non-strings count as missing."""
    try:
        obj = json.loads(js, parse_constant=refuse_constant) if js else None
    except (ValueError, RecursionError):  # the latter for thousands of nested brackets
        obj = None
    if not isinstance(obj, dict):
        return {"parsed": False, "pairs": None}
    pairs = obj.get("qa_pairs")
    if not isinstance(pairs, list):
        return {"parsed": True, "pairs": None}
    return {"parsed": True, "pairs": [
        {k: json_text(p.get(k)) if isinstance(p, dict) else None for k in ("instruction", "input", "output")}
        for p in pairs]}


ARROW_PAYLOAD = pa.struct([("parsed", pa.bool_()), ("pairs", pa.list_(pa.struct([(f, pa.string()) for f in ("instruction", "input", "output")])))])


@F.arrow_udf(PAYLOAD)
def _payload(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return mapped(batches, payload_of, ARROW_PAYLOAD)


# A filter on the result would else run the function a second time below itself.
_payload = _payload.asNondeterministic()


def with_payload(answers: DataFrame, content: str = "content") -> DataFrame:
    """Add ``parsed`` (the text is one JSON object) and ``pairs`` (qa_pairs, may be null).

    Spark's JSON readers stop after the first value and ignore what follows, so the
    strict parse of the sliced text runs in Python (Arrow batches); the think spans and
    the brace slice are cut in the JVM first, so only the candidate text is shipped.
    Answers that have both columns already, such as stored ones, are left as they are.
    """
    if {"parsed", "pairs"} <= set(answers.columns):
        return answers
    p = answers.withColumn("_p", _payload(json_part(F.col(content))))
    return (p.withColumn("parsed", F.col("_p.parsed")).withColumn("pairs", F.col("_p.pairs")).drop("_p"))


def record_count(pairs: str = "pairs") -> Column:
    """How many of an answer's pairs give a QA record."""
    return F.size(F.filter(F.coalesce(F.col(pairs), F.array()), _pair_ok))


def parse_answers(answers: DataFrame, *keep: str) -> DataFrame:
    """Answers with at least one pair: (answer_id, doc_key, window_idx, pairs) and the columns ``keep``."""
    return (with_payload(answers).where(F.size(F.coalesce("pairs", F.array())) > 0)
            .select("answer_id", "doc_key", "window_idx", *keep, "pairs"))


def _pair_ok(p: Column) -> Column:
    return p["instruction"].isNotNull() & p["output"].isNotNull()


def qa_rejects(answers: DataFrame) -> DataFrame:
    """Why an answer or a pair gives no record: no_json, no_pairs or missing_field."""
    p = with_payload(answers)
    has_pairs = F.size(F.coalesce("pairs", F.array())) > 0
    whole = (p.where(~has_pairs)
             .select("answer_id", F.lit(None).cast("int").alias("ordinal"),
                     F.when(F.col("parsed"), F.lit("no_pairs")).otherwise(F.lit("no_json")).alias("reason")))
    per_pair = (p.where(has_pairs).select("answer_id", F.posexplode("pairs").alias("ordinal", "p"))
                .where(~_pair_ok(F.col("p")))
                .select("answer_id", F.col("ordinal").cast("int"), F.lit("missing_field").alias("reason")))
    return whole.unionByName(per_pair)


def record_id(doc_key: Column, window_idx: Column, ordinal: Column, instruction: Column) -> Column:
    """Stable id: hex SHA-256 of doc_key, window_idx, ordinal, instruction joined by U+001F."""
    return F.sha2(F.concat_ws(ID_SEPARATOR, doc_key, window_idx.cast("string"), ordinal.cast("string"),
                              F.coalesce(instruction, F.lit(""))), 256)


def exploded_pairs(answers: DataFrame, *keep: str) -> DataFrame:
    """One row per pair of every parsed answer, with its 0-based ordinal and the columns ``keep``."""
    return (parse_answers(answers, *keep)
            .select("answer_id", "doc_key", "window_idx", *keep, F.posexplode("pairs").alias("ordinal", "p"))
            .withColumn("ordinal", F.col("ordinal").cast("int")))


def record_ids(answers: DataFrame) -> DataFrame:
    e = exploded_pairs(answers)
    return e.select("answer_id", "ordinal",
                    record_id(F.col("doc_key"), F.col("window_idx"), F.col("ordinal"),
                              F.col("p.instruction")).alias("id"))


def markdown_hashes(files: DataFrame, folder: str = MARKDOWN_FOLDER) -> DataFrame:
    """(path, md5) of the Markdown files; the path filter reaches the Parquet scan."""
    return (files.where(F.col("path").startswith(folder + "/") & F.col("path").endswith(".md"))
            .groupBy("path").agg(F.min(F.md5("content")).alias("md5")))


def assemble_qa_records(answers: DataFrame, files: DataFrame, meta: DataFrame,
                        run_ts: _dt.datetime, latest_only: bool = True) -> DataFrame:
    """QA records from stored answers.

    Latest retry per window; every pair with instruction and output becomes one record
    with a stable id; file hash from the Markdown file's bytes (computed once per file);
    license and source from the metadata lookup by stem, 'Unbekannt' when absent. Both
    lookups have one row per document, so the joins stay narrow on the record side.
    """
    needed = ["answer_id", "doc_key", "source_format", "window_idx", "content", "received_at", "parsed", "pairs"]
    src = answers.select(*[c for c in needed if c in answers.columns])
    src = latest_answers(src) if latest_only else src
    e = exploded_pairs(src).withColumn("file_path", F.concat(F.lit(MARKDOWN_FOLDER + "/"), "doc_key", F.lit(".md")))
    hashes = markdown_hashes(files)
    return records_of_pairs(e.join(hashes, e["file_path"] == hashes["path"], "left"), meta, run_ts)


def records_of_pairs(pairs: DataFrame, meta: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """QA records of exploded pairs that carry the path and hash (``file_path``, ``md5``) of their document."""
    e = pairs.where(_pair_ok(F.col("p"))).withColumn("source_file", F.concat("doc_key", F.lit(".md")))
    look = stem_lookup(meta)
    j = e.join(look, e["doc_key"] == look["stem"], "left")

    def unknown(c):
        return F.when(F.col(c).isNull() | (F.col(c) == F.lit("")), F.lit(UNKNOWN)).otherwise(F.col(c))

    return j.select(
        record_id(F.col("doc_key"), F.col("window_idx"), F.col("ordinal"), F.col("p.instruction")).alias("id"),
        F.col("p.instruction").alias("instruction"),
        F.coalesce(F.col("p.input"), F.lit("")).alias("input"),
        F.col("p.output").alias("output"),
        "source_file", "file_path", F.col("md5").alias("file_hash_md5"),
        iso_literal(run_ts).alias("created_at"),
        unknown("license").alias("license"), unknown("source").alias("source"),
    ).select(*QA_COLUMNS)


def new_records_only(records: DataFrame, existing: DataFrame | None, key: str = "id") -> DataFrame:
    """Records whose id is not in the existing dataset (so a rerun appends nothing)."""
    if existing is None:
        return records
    return records.join(existing.select(F.col(key).alias("_old")), F.col(key) == F.col("_old"), "left_anti")


def token_usage(answers: DataFrame) -> DataFrame:
    """Per doc_key over all answers: counts and sums of the usage fields (null when none)."""
    return answers.groupBy("doc_key").agg(
        F.count(F.lit(1)).alias("n_answers"),
        F.sum(F.col("usage").isNull().cast("long")).alias("n_without_usage"),
        F.sum(F.col("usage.prompt_tokens").cast("long")).alias("prompt_tokens"),
        F.sum(F.col("usage.completion_tokens").cast("long")).alias("completion_tokens"),
        F.sum(F.col("usage.total_tokens").cast("long")).alias("total_tokens"))


def answers_from_conversations(conversations: DataFrame) -> DataFrame:
    """A user turn followed by an assistant turn → (window_id, window_text, content).

    The content wraps the pair the way chat models answer: a think span, prose before and
    after, and the JSON object in between.
    """
    # Equal turns are ordered by role, then text, nulls last.
    w = Window.partitionBy("conv_id").orderBy("turn", F.col("role").asc_nulls_last(),
                                              F.col("text").asc_nulls_last())
    c = (conversations.where(F.col("turn").isNotNull())
         .withColumn("next_role", F.lead("role").over(w))
         .withColumn("next_text", F.lead("text").over(w)))
    pairs = c.where((F.col("role") == "user") & (F.col("next_role") == "assistant"))
    payload = F.to_json(F.struct(F.array(F.struct(
        F.col("text").alias("instruction"), F.lit("").alias("input"),
        F.col("next_text").alias("output"))).alias("qa_pairs")))
    return pairs.select(
        F.concat_ws(":", F.col("conv_id").cast("string"), F.col("turn").cast("string")).alias("window_id"),
        F.col("text").alias("window_text"),
        F.concat(F.lit("<think>plan "), F.col("conv_id").cast("string"), F.lit("</think>\nHier: "),
                 payload, F.lit(" Ende")).alias("content"))


GENERATED = T.StructType([
    T.StructField("window_id", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("prompt_tokens", T.IntegerType()),
    T.StructField("completion_tokens", T.IntegerType()),
    T.StructField("error", T.StringType()),
])
ARROW_GENERATED = pa.schema([("window_id", pa.string()), ("content", pa.string()), ("prompt_tokens", pa.int32()),
                             ("completion_tokens", pa.int32()), ("error", pa.string())])

Generator = Callable[[str], tuple[str, int | None, int | None]]


def generate_answers(windows: DataFrame, generator: Generator, id_col: str = "window_id",
                     text_col: str = "window_text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Call ``generator(window_text) -> (content, prompt_tokens, completion_tokens)`` once
    per window, in parallel over the window partitions, and keep its usage.

    A failing call gives a row with null content and the error's text, so one bad window
    never fails the run. Columns named in ``keep`` go through unchanged.
    """
    kept = windows.select(*keep).schema.fields

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for few in portions(batches):
            out = []
            for wid, text in zip(few[id_col].to_pylist(), few[text_col].to_pylist()):
                try:
                    out.append((wid, *generator(text), None))
                except Exception as e:  # whatever the caller's function raises is kept as text
                    out.append((wid, None, None, None, f"{type(e).__name__}: {e}"))
            columns = [pa.array([row[k] for row in out], kind) for k, kind in enumerate(ARROW_GENERATED.types)]
            yield pa.RecordBatch.from_arrays([*columns, *[few[c] for c in keep]], names=[*ARROW_GENERATED.names, *keep])

    g = (windows.select(F.col(id_col).cast("string").alias(id_col), text_col, *keep)
         .mapInArrow(run, T.StructType([*GENERATED.fields, *kept])))
    usage = F.when(F.col("prompt_tokens").isNotNull() | F.col("completion_tokens").isNotNull(),
                   F.struct("prompt_tokens", "completion_tokens",
                            (F.col("prompt_tokens") + F.col("completion_tokens")).alias("total_tokens")))
    return g.select("window_id", *keep, "content", usage.alias("usage"), "error")


def whole_window_generator(text: str) -> tuple[str, int, int]:
    """Offline stand-in for a model: one question about the window, answered by the whole window."""
    pair = {"instruction": "Worum geht es in diesem Text?", "input": "", "output": text}
    return json.dumps({"qa_pairs": [pair]}, ensure_ascii=False), len(text.split()), len(text.split())


def extractive_generator(text: str) -> tuple[str, int, int]:
    """Offline stand-in for a model: one pair for every sentence of the window.

    Usage counts whitespace tokens. Used where no model endpoint is configured, so the
    whole chain runs end to end on real windows.
    """
    words = text.split()
    sentences = [s for s in re.split(r"(?<=[.!?])\s+", text.strip()) if s]
    pairs = [{"instruction": f"Wie lautet der Satz, der mit '{' '.join(s.split()[:5])}' beginnt?", "input": "", "output": s}
             for s in sentences]
    content = "<think>Abschnitt lesen</think>\n" + json.dumps({"qa_pairs": pairs}, ensure_ascii=False)
    return content, len(words), len(content.split())
