"""Markdown rules, one document per row.

Cleaning decides each line from its own kind and that of the line before. Spark's array
functions can express that, but run interpreted, so the lines are walked in a small
Python function over Arrow batches. Every other rule is a JVM expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.functions.batches import mapped
from scriptorium.functions.text import _c, remove_control
from scriptorium.functions.unicode import space_class

CHAPTER_SEPARATOR = "\n\n---\n\n"
LINE_END = re.compile("[\n\u2028\u2029]")
MARKED_LINE = re.compile(r"(?P<indent>\s*)(?:(?P<heading>#+)|(?P<item>[-*]|\d+\.))(?P<rest>.*)", re.S)
#: Rendered text has a blank behind each mark; without one, as in ``**Wort**`` or ``1.5``, it is text.
SPACED_LINE = re.compile(MARKED_LINE.pattern.replace("(?P<rest>", r"(?=\s)(?P<rest>"), re.S)


def typed_line(line: str, marks: re.Pattern = MARKED_LINE) -> tuple[str, str]:
    """Kind of a line (blank, text, heading or item) and its normal form."""
    line = line.rstrip()
    marked = marks.fullmatch(line)
    if not marked:
        return ("text" if line else "blank"), line
    rest = marked["rest"].strip()
    if marked["heading"]:
        return "heading", f"{marked['heading']} {rest}"
    return "item", f"{' ' * len(marked['indent'])}{marked['item']} {rest}"


def tidy_lines(text: str, rendered: bool = False) -> str:
    """Markdown with normal headings and list items, and single blank lines around them.

    In ``rendered`` text only marks followed by a blank count, and code blocks stay as they are.
    """
    lines, before, code = [], "blank", False
    for line in LINE_END.split(text):
        fence = rendered and line.lstrip().startswith("```")
        kind, line = ("text", line) if code or fence else typed_line(line, SPACED_LINE if rendered else MARKED_LINE)
        code ^= fence
        if kind == before == "blank":
            continue
        if kind in ("heading", "item") and before != "blank" and not kind == before == "item":
            lines.append("")
        lines.append(line)
        before = kind
    if before == "blank" and lines:
        lines.pop()
    return "".join(f"{line}\n" for line in lines)


@F.arrow_udf(T.StringType())
def _tidy(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return mapped(batches, lambda text: None if text is None else tidy_lines(text), pa.string())


@F.arrow_udf(T.StringType())
def _tidy_rendered(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return mapped(batches, lambda text: None if text is None else tidy_lines(text, rendered=True), pa.string())


def clean_rendered(col) -> Column:
    """As :func:`clean_markdown`, for Markdown that was rendered from HTML and so has proper marks."""
    return _tidy_rendered(remove_control(_c(col)))


def clean_markdown(col) -> Column:
    """Normalised Markdown of a text column.

    Control characters other than line feed and tab go. Lines lose white space at their end;
    ``##Titel`` becomes ``## Titel``, ``-eins`` becomes ``- eins`` and ``3.drei`` becomes
    ``3. drei``, list items with their indent. One blank line stays of several, none at the
    start; one is put before a heading or list, not between items. The text ends with one
    line feed. Applying it twice changes nothing.
    """
    return _tidy(remove_control(_c(col)))


def markdown_to_text(col) -> Column:
    """Plain text of cleaned Markdown.

    Blank lines go. Links and images go with their label; code ticks, emphasis marks and
    heading marks go and leave their text. Lines are stripped and may become empty; there is
    no line feed at the end.
    """
    inner_space = f"[{space_class()}&&[^\\n]]"
    steps = [
        (f"(?md)^{inner_space}*\\n", ""),
        (r"\n\z", ""),
        (r"!?\[[^\n]*?\]\([^\n]*?\)", ""),
        (r"`{1,3}([^\n]*?)`{1,3}", "$1"),
        (r"[*_]{1,3}([^\n]*?)[*_]{1,3}", "$1"),
        (r"#+ ", ""),
        (f"(?md)^{inner_space}+|{inner_space}+$", ""),
    ]
    text = _c(col)
    for pattern, replacement in steps:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def join_in_order(idx: Column, text: Column, sep: str = CHAPTER_SEPARATOR) -> Column:
    """Aggregate: the group's texts ordered by ``idx`` joined by ``sep``."""
    parts = F.array_sort(F.collect_list(F.struct(idx.alias("i"), text.alias("t"))))
    return F.array_join(F.transform(parts, lambda x: x["t"]), sep)
