"""Queries compared with plain-Python statements of their rules over the same rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import re

import duckdb
import pytest

from compare import bag
from scriptorium.plans import answers, documents, records

TS = dt.datetime(2026, 1, 2, 3, 4, 5, 600)
TS_TEXT = "2026-01-02T03:04:05.000600+00:00"


def rows(base, table, cols="*"):
    con = duckdb.connect()
    cur = con.execute(f"SELECT {cols} FROM read_parquet('{os.path.join(base, table + '.parquet')}')")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def one_object(value):
    try:
        v = json.loads(value)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def text_or_none(v):
    return v if isinstance(v, str) else None


def blank(v):
    return not isinstance(v, str) or v.strip() == ""


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_read_jsonl_skip_bad(spark, base):
    want = []
    for r in rows(base, "entry_log"):
        o = one_object(r["value"])
        if o is None:
            continue
        m = o.get("meta")
        meta = None
        if isinstance(m, dict):
            tags = m.get("tags")
            meta = (text_or_none(m.get("created_at")),
                    tuple(tags) if isinstance(tags, list) else None,
                    text_or_none(m.get("source")), text_or_none(m.get("license")))
        want.append((r["line_id"], text_or_none(o.get("instruction")), text_or_none(o.get("input")),
                     text_or_none(o.get("output")), meta))
    got = bag(records.read_jsonl_skip_bad(spark, base).collect())
    assert got == bag(want)


def test_validate_entries(spark, base):
    want = []
    for r in rows(base, "entry_log"):
        o = one_object(r["value"])
        if o is None:
            reason = "malformed"
        elif blank(o.get("instruction")):
            reason = "empty_instruction"
        elif blank(o.get("output")):
            reason = "empty_output"
        else:
            reason = None
        want.append((r["line_id"], reason is None, reason))
    assert bag(records.validate_entries(spark, base).collect()) == bag(want)


def test_import_sheet_records(spark, base):
    want = []
    for r in rows(base, "sheet_rows"):
        if r["instruction"] is None or r["output"] is None:
            continue
        tags = [t.strip() for t in (r["tags"] or "").split(",")]
        want.append((r["row_id"], r["instruction"].strip(), (r["input"] or "").strip(), r["output"].strip(),
                     (TS_TEXT, tuple(t for t in tags if t), (r["source"] or "").strip(), (r["license"] or "").strip())))
    assert bag(records.import_sheet_records(spark, base, TS).collect()) == bag(want)


def _payload(content):
    if content is None:
        return "no_json", None
    s = re.sub(r"<think>.*?</think>", "", content, flags=re.S)
    i, j = s.find("{"), s.rfind("}")
    if i < 0 or j < i:
        return "no_json", None
    o = one_object(s[i:j + 1])
    if o is None:
        return "no_json", None
    pairs = o.get("qa_pairs")
    if not isinstance(pairs, list) or not pairs:
        return "no_pairs", None
    return None, pairs


def test_parse_answers_and_rejects(spark, base):
    parsed, rejects = [], []
    for r in rows(base, "answers"):
        reason, pairs = _payload(r["content"])
        if reason:
            rejects.append((r["answer_id"], None, reason))
            continue
        parsed.append((r["answer_id"], r["doc_key"], r["window_idx"],
                       tuple((text_or_none(p.get("instruction")), text_or_none(p.get("input")),
                              text_or_none(p.get("output"))) if isinstance(p, dict) else (None, None, None)
                             for p in pairs)))
        for k, p in enumerate(pairs):
            if not isinstance(p, dict) or p.get("instruction") is None or p.get("output") is None:
                rejects.append((r["answer_id"], k, "missing_field"))
    assert bag(answers.parse_answers(spark, base).collect()) == bag(parsed)
    assert bag(answers.qa_rejects(spark, base).collect()) == bag(rejects)


def test_qa_records(spark, base):
    latest = {}
    for r in rows(base, "answers"):
        k = (r["doc_key"], r["source_format"], r["window_idx"])
        if k not in latest or (r["received_at"], r["answer_id"]) > (latest[k]["received_at"], latest[k]["answer_id"]):
            latest[k] = r
    md5 = {r["path"]: hashlib.md5(bytes(r["content"])).hexdigest() for r in rows(base, "source_files")}
    meta = {}
    for r in sorted(rows(base, "pdf_meta"), key=lambda r: r["line_id"]):
        name = r["filename"]
        stem = name.rsplit(".", 1)[0] if "." in name[1:] else name
        meta[stem] = r
    want = []
    for r in latest.values():
        _, pairs = _payload(r["content"])
        for k, p in enumerate(pairs or []):
            if not isinstance(p, dict) or not isinstance(p.get("instruction"), str) or not isinstance(p.get("output"), str):
                continue
            rid = hashlib.sha256("\x1f".join([r["doc_key"], str(r["window_idx"]), str(k), p["instruction"]])
                                 .encode("utf-8")).hexdigest()
            sf = r["doc_key"] + ".md"
            m = meta.get(r["doc_key"], {})
            want.append((rid, p["instruction"], p.get("input") or "", p["output"], sf, "data/markdown/" + sf,
                         md5.get("data/markdown/" + sf), TS_TEXT, m.get("license") or "Unbekannt",
                         m.get("source") or "Unbekannt"))
    assert bag(answers.qa_records(spark, base, TS).collect()) == bag(want)


def test_answers_from_conversations(spark, base):
    conv = {}
    for r in rows(base, "conversations"):
        if r["turn"] is not None:
            conv.setdefault(r["conv_id"], []).append(r)
    want = []
    for cid, turns in conv.items():
        turns.sort(key=lambda r: (r["turn"], r["role"] is None, r["role"] or "", r["text"] is None, r["text"] or ""))
        for a, b in zip(turns, turns[1:]):
            if a["role"] == "user" and b["role"] == "assistant":
                want.append((f"{cid}:{a['turn']}", a["text"]))
    got = answers.answers_from_conversations(spark, base).collect()
    assert bag((r.window_id, r.window_text) for r in got) == bag(want)
    for r in got:
        reason, pairs = _payload(r.content)
        assert reason is None and pairs[0].get("instruction") == r.window_text


LICENSES = [
    ("CC-BY-SA-4.0", lambda t: re.search(r"cc[ -]by[ -]sa[ -]4\.0", t)),
    ("CC-BY-NC-4.0", lambda t: re.search(r"creative commons.*nicht kommerziell", t) or re.search(r"cc[ -]by[ -]nc[ -]4\.0", t)),
    ("Apache-2.0", lambda t: re.search(r"apache license.*2\.0", t)),
    ("MIT", lambda t: "mit license" in t or "spdx-license-identifier: mit" in t),
    ("GPL-3.0", lambda t: re.search(r"gpl[ -]?3(?!\d)", t)),
]


def test_infer_license(spark, base):
    want = []
    for d in documents.markdown_sources(spark, base).collect():
        t = d.text.lower()
        want.append((d.doc_key, next((name for name, hit in LICENSES if hit(t)), "Unbekannt")))
    assert bag(documents.infer_license(spark, base).collect()) == bag(want)


def test_to_json_drop_nulls(spark, base):
    cols = ["qa_id", "instruction", "input", "output", "source_file", "file_path", "file_hash_md5",
            "created_at", "license", "source"]
    want = [(r["qa_id"], tuple(sorted((c, r[c]) for c in cols if r[c] is not None))) for r in rows(base, "qa_records")]
    got = [(r.qa_id, tuple(sorted(json.loads(r.json).items()))) for r in records.to_json_drop_nulls(spark, base).collect()]
    assert bag(got) == bag(want)


def _meta_fields(o):
    m = o.get("meta")
    src = m if isinstance(m, dict) else ({} if m is not None else o)
    return {k: src.get(k) for k in ("created_at", "tags", "source", "license")}


def _scan_tags(text, rules):
    """Left to right; at each place the longest surface that may match there wins."""
    out, i = [], 0
    by_len = sorted(rules, key=lambda r: -len(r[2]))
    while i < len(text):
        for token, category, surface in by_len:
            if not text.startswith(surface, i):
                continue
            end = i + len(surface)
            line_start = i == 0 or text[i - 1] == "\n"
            if category == "Markdown":
                if surface == "---" and not (line_start and (end == len(text) or text[end] == "\n")):
                    continue
                if surface.endswith(" ") and not line_start:
                    continue
            elif (i > 0 and text[i - 1].isalnum()) or (end < len(text) and text[end].isalnum()):
                continue
            out.append(token)
            i = end
            break
        else:
            out.append(text[i])
            i += 1
    return "".join(out)


def test_tag_domain_tokens(spark, base):
    cat = [(r["token"], r["category"], r["surface"]) for r in rows(base, "token_catalog") if r["surface"] is not None]
    want = [(d.doc_key, _scan_tags(d.markdown, cat)) for d in documents.clean_markdown(spark, base).collect()]
    assert bag(documents.tag_domain_tokens_text(spark, base).collect()) == bag(want)


def test_window_answer_coverage(spark, base):
    tok = re.compile(r"\w+|[^\w\s]")
    n_win = {}
    for d in documents.clean_markdown(spark, base).collect():
        n = len(tok.findall(d.markdown))
        k, start = 0, 0
        while start < n:
            k += 1
            if start + 2048 >= n:
                break
            start += 1024
        n_win[d.doc_key] = k
    latest = {}
    for r in rows(base, "answers"):
        if r["source_format"] != "md":
            continue
        key = (r["doc_key"], r["window_idx"])
        if key not in latest or (r["received_at"], r["answer_id"]) > (latest[key]["received_at"], latest[key]["answer_id"]):
            latest[key] = r
    stats = {k: {"answered": 0, "rejected": 0, "orphan": set(), "records": 0} for k in n_win}
    for (doc, w), r in latest.items():
        if doc not in stats:
            continue
        _, pairs = _payload(r["content"])
        good = sum(1 for p in pairs or [] if isinstance(p, dict) and isinstance(p.get("instruction"), str)
                   and isinstance(p.get("output"), str))
        s = stats[doc]
        s["records"] += good
        if 0 <= w < n_win[doc]:
            s["answered" if good else "rejected"] += 1
        elif good:
            s["orphan"].add(w)
    want = [(k, n_win[k], s["answered"], s["rejected"], n_win[k] - s["answered"] - s["rejected"], len(s["orphan"]),
             s["records"]) for k, s in stats.items()]
    assert bag(answers.window_answer_coverage(spark, base).collect()) == bag(want)


def test_domain_token_counts_and_detag(spark, base):
    cat = [(r["token"], r["category"], r["surface"]) for r in rows(base, "token_catalog") if r["surface"] is not None]
    tokens = {t for t, _, _ in cat}
    n, docs = {t: 0 for t in tokens}, {t: 0 for t in tokens}
    originals = {}
    for d in documents.clean_markdown(spark, base).collect():
        originals[d.doc_key] = d.markdown
        tagged = _scan_tags(d.markdown, cat)
        seen = set()
        for t in sorted(tokens, key=len, reverse=True):
            k = tagged.count(t)
            if k:
                n[t] += k
                seen.add(t)
                tagged = tagged.replace(t, "")
        for t in seen:
            docs[t] += 1
    category = {t: c for t, c, _ in cat}
    want = [(t, category[t], n[t], docs[t]) for t in tokens]
    assert bag(documents.domain_token_counts(spark, base).collect()) == bag(want)
    for r in documents.detag_domain_tokens(spark, base).collect():
        src = originals[r.doc_key]
        if not any(t in src for t in tokens):
            assert r.text == src


def _corpus(base):
    out = {}
    for r in rows(base, "source_files", "path, content"):
        if r["path"].startswith("corpus/") and r["path"].endswith(".txt"):
            out[r["path"]] = bytes(r["content"]).decode("utf-8", "ignore")
    return out


def _totals(texts):
    tok = re.compile(r"\w+|[^\w\s]")
    chars = sum(len(t) for t in texts)
    tokens = sum(len(tok.findall(t)) for t in texts)
    ratio = round(tokens / chars, 3) if chars else None
    return len(texts), chars, tokens, ratio, (None if ratio is None else 0.20 <= ratio <= 0.35)


def test_corpus_reports(spark, base):
    from scriptorium.plans import corpus

    texts = _corpus(base)
    assert bag(corpus.read_corpus_text(spark, base).collect()) == bag((p, t, len(t)) for p, t in texts.items())
    assert bag(corpus.corpus_stats(spark, base).collect()) == bag([_totals(list(texts.values()))])
    first = [texts[p] for p in sorted(texts)[:5]]
    assert bag(corpus.corpus_stats_capped(spark, base, max_files=5).collect()) == bag([_totals(first)])
    topics = {}
    for p, t in texts.items():
        topics.setdefault(p.split("/")[1], []).append(t)
    assert bag(corpus.corpus_stats_by_topic(spark, base).collect()) == bag(
        (k, *_totals(v)) for k, v in topics.items())
    assert bag(corpus.format_de(spark, base).collect()) == bag(
        (p, len(t), f"{len(t):,}".replace(",", ".")) for p, t in texts.items())


def test_special_hits_and_pair_counts(spark, base):
    from collections import Counter

    from scriptorium.plans import corpus

    texts = _corpus(base)
    specials = [r["line"].strip() for r in sorted(rows(base, "token_lines"), key=lambda r: r["line_no"])
                if r["line"].strip()]
    uniq = list(dict.fromkeys(specials))
    pat = re.compile("|".join(re.escape(s) for s in sorted(uniq, key=len, reverse=True)))
    cnt = Counter(m.group(0) for t in texts.values() for m in pat.finditer(t))
    top = sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert [tuple(r) for r in corpus.special_hits(spark, base).orderBy("rank").collect()] == \
        [(i + 1, t, n) for i, (t, n) in enumerate(top)]
    pairs = Counter()
    for r in corpus.word_counts(spark, base).collect():
        for p in zip(r.piece, r.piece[1:]):
            pairs[p] += r.n
    assert bag(corpus.pair_counts(spark, base).collect()) == bag((a, b, n) for (a, b), n in pairs.items())


def test_html_headings(spark, base):
    import html as html_lib

    from scriptorium.plans import epub

    want = []
    for r in epub.explode_epub(spark, base).collect():
        body = re.sub(r"(?is)<(head|script|style)\b.*?</\1>", "", r.html)
        for k, m in enumerate(re.finditer(r"(?is)<h([1-6])\b[^>]*>(.*?)</h\1>", body)):
            text = " ".join(html_lib.unescape(re.sub(r"<[^>]*>", "", m.group(2))).split())
            want.append((r.book_id, r.item_idx, k, int(m.group(1)), text, "#" * int(m.group(1)) + " " + text))
    assert bag(epub.html_headings(spark, base).collect()) == bag(want)
