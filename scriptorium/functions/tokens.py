"""Tokenizer text steps: special-token splitting, NFKC + lower case, byte-level pieces.

Spark has no NFKC normaliser and Java's Unicode tables are older than Python's, so these
per-text steps are Python functions applied to small portions of Arrow batches.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.functions.batches import list_array, mapped, portions

# GPT-2 pre-token pattern: contractions, letters, numbers, other non-space runs (each
# with an optional leading space), then white space.
GPT2_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = T.ArrayType(T.StructType([T.StructField("piece", T.StringType()),
                                   T.StructField("special", T.BooleanType())]))


_MEMO: dict = {}


def byte_to_char() -> dict[int, str]:
    """The GPT-2 byte → visible character map.

    Printable Latin-1 bytes ('!'..'~', '¡'..'¬', '®'..'ÿ') stand for themselves; the other
    68 bytes are numbered in order onto U+0100 and up (so space is 'Ġ', LF is 'Ċ').
    """
    if "b2c" in _MEMO:
        return _MEMO["b2c"]
    keep = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b <= 0xFF]
    out, extra = {}, 0
    for b in range(256):
        if b in keep:
            out[b] = chr(b)
        else:
            out[b] = chr(256 + extra)
            extra += 1
    _MEMO["b2c"] = out
    return out


def char_to_byte() -> dict[str, int]:
    if "c2b" not in _MEMO:
        _MEMO["c2b"] = {c: b for b, c in byte_to_char().items()}
    return _MEMO["c2b"]


def _tables() -> tuple[dict, dict]:
    """Translation tables byte (as a Latin-1 character) ↔ visible character."""
    if "tables" not in _MEMO:
        b2c = byte_to_char()
        _MEMO["tables"] = (str.maketrans({chr(b): c for b, c in b2c.items()}),
                           str.maketrans({c: chr(b) for b, c in b2c.items()}))
    return _MEMO["tables"]


def to_byte_chars(text: str) -> str:
    """UTF-8 bytes of ``text`` shown through the byte map (one character per byte)."""
    return text.encode("utf-8").decode("latin-1").translate(_tables()[0])


def from_byte_chars(text: str) -> bytes:
    """The bytes a byte-mapped string stands for."""
    return text.translate(_tables()[1]).encode("latin-1")


def specials_regex(specials: tuple[str, ...]):
    """Alternation of the special tokens, longest first, or None when there are none."""
    if not specials:
        return None
    key = ("sp", specials)
    if key not in _MEMO:
        _MEMO[key] = re.compile("|".join(re.escape(s) for s in sorted(set(specials), key=lambda s: (-len(s), s))))
    return _MEMO[key]


def split_specials(text: str, specials: tuple[str, ...]) -> list[tuple[str, bool]]:
    """Text → [(segment, is_special)], specials matched exactly, longest first."""
    pat = specials_regex(specials)
    if pat is None:
        return [(text, False)] if text else []
    out, pos = [], 0
    for m in pat.finditer(text):
        if m.start() > pos:
            out.append((text[pos:m.start()], False))
        out.append((m.group(0), True))
        pos = m.end()
    if pos < len(text):
        out.append((text[pos:], False))
    return out


def normalized_segments(text: str, specials: tuple[str, ...] = ()) -> list[tuple[str, bool]]:
    """[(segment, is_special)]: NFKC then lower case, composed again; specials stay as they are."""
    return [(seg if sp else unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", seg).lower()), sp)
            for seg, sp in split_specials(text, specials)]


def normalize(text: str, specials: tuple[str, ...] = ()) -> str:
    """The normalised segments of ``text``, joined."""
    return "".join(seg for seg, _ in normalized_segments(text, specials))


def _gpt2():
    if "gpt2" not in _MEMO:
        _MEMO["gpt2"] = regex.compile(GPT2_PATTERN)
    return _MEMO["gpt2"]


def pretokenize(text: str, specials: tuple[str, ...] = ()) -> list[tuple[str, bool]]:
    """Byte-level pieces of a text once normalised: one space put before the text, specials
    kept whole, every other piece shown through the byte map.

    Specials are cut out before normalising, so text that only looks like one when
    lower-cased stays text.
    """
    segments = normalized_segments(text, specials)
    if not segments:
        return []
    if segments[0][1]:
        segments.insert(0, (" ", False))
    else:
        segments[0] = (" " + segments[0][0], False)
    pat = _gpt2()
    out: list[tuple[str, bool]] = []
    for seg, sp in segments:
        if sp:
            out.append((seg, True))
        else:
            out.extend((to_byte_chars(p), False) for p in pat.findall(seg))
    return out


def normalize_col(col: Column, specials: list[str]) -> Column:
    sp = tuple(specials)

    @F.arrow_udf(T.StringType())
    def _norm(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return mapped(batches, lambda t: None if t is None else normalize(t, sp), pa.string())

    return _norm(col)


def pieces_col(col: Column, specials: list[str]) -> Column:
    """array<struct<piece, special>> of a text column, normalised on the way."""
    sp = tuple(specials)

    @F.arrow_udf(PIECES)
    def _pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for few in portions(batches):
            found = [pretokenize(t, sp) if t is not None else [] for t in few.to_pylist()]
            yield list_array([len(x) for x in found], pa.StructArray.from_arrays(
                [pa.array([p for x in found for p, _ in x], pa.string()), pa.array([s for x in found for _, s in x], pa.bool_())],
                ["piece", "special"]))

    return _pieces(col)
