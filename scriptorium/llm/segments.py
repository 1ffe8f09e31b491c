"""Exact tokenizer output from the segments between single blanks.

Byte-level and word-end BPE never join text across one plain blank that stands between
two visible characters, so a text may be cut there and its segments encoded one by one.
Words repeat, so each Python worker keeps what it has encoded in a table of bounded size
and asks the tokenizer only for segments that it has not seen.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable

SAFE_BLANK = re.compile(r" (?<=\S )(?=\S)")
# White space other than the blank and the line feed.
RARE_SPACE = re.compile("[\t\x0b-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
BATCH_BYTES = 1 << 18
TABLE_SEGMENTS = 800_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def evenly_spaced(text: str) -> bool:
    """Whether every blank of ``text`` stands alone between two visible characters."""
    return not ("  " in text or " \n" in text or "\n " in text or text[:1] == " " or text[-1:] == " "
                or RARE_SPACE.search(text))


def safe_segments(text: str) -> list[str]:
    """``text`` cut at, and without, every single blank between two visible characters."""
    return text.split(" ") if evenly_spaced(text) else SAFE_BLANK.split(text)


def balanced_batches(texts: Iterable[str], limit: int = BATCH_BYTES) -> Iterable[list[str]]:
    """Lists of texts of about ``limit`` bytes (UTF-8) together; a longer text stands alone."""
    batch, size = [], 0
    for text in texts:
        more = len(text) if text.isascii() else len(text.encode())
        if batch and size + more > limit:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += more + 1
    if batch:
        yield batch


class LengthTable:
    """Token counts of segments, by the ``tokenizers`` library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, int] = {}

    def _encode(self, segments: Iterable[str]) -> None:
        # A segment is encoded with the blank before it, which may be part of its first token.
        for batch in balanced_batches(segments):
            found = self.tokenizer.encode_batch_fast([" " + s for s in batch], add_special_tokens=False)
            self.known.update(zip(batch, map(len, found), strict=True))

    def _learn(self, segments: set[str]) -> None:
        """Add segments; a word and the full stop or comma that ends it never share a token,
        and that mark is one token. Words whose lower case ends in no letter, as that of a dotted
        capital I does, are left to the tokenizer."""
        known = self.known
        ended = [s for s in segments if s[-1:] in (".", ",") and s[:-1].isalpha() and s[:-1].lower()[-1].isalpha()]
        self._encode((segments.difference(ended) | {s[:-1] for s in ended}) - known.keys())
        known.update((s, known[s[:-1]] + 1) for s in ended)

    def counts(self, texts: list[str]) -> Iterable[int]:
        """The number of tokens of each text."""
        for batch in balanced_batches(texts, 1 << 22):
            if len(self.known) > TABLE_SEGMENTS:
                self.known = {}
            cut = [safe_segments(text) for text in batch]
            firsts = [c.pop(0) for c in cut]
            firsts = [len(x) for x in self.tokenizer.encode_batch_fast(firsts, add_special_tokens=False)]
            self._learn(set().union(*cut).difference(self.known))
            for first, rest in zip(firsts, cut, strict=True):
                yield first + sum(map(self.known.__getitem__, rest))


@functools.lru_cache(maxsize=4)
def length_table(path: str) -> LengthTable:
    """The worker's table of token counts for the tokenizer at ``path``."""
    return LengthTable(path)
