"""XHTML chapters → Markdown, and the headings the conversion renders.

Spark has no HTML parser, so both run per document over Arrow batches with the standard
library's ``html.parser`` (entities are unescaped by the parser). The renderer
writes ATX headings, paragraphs as blank-line blocks, ``**bold**``, ``*italic*``, links,
images, nested lists, code, block quotes, rules and pipe tables, and drops the head,
scripts, styles and comments.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.functions.batches import mapped

HIDDEN = {"head", "script", "style", "title"}
BLOCKS = {"p", "div", "body", "html", "article", "section", "nav", "footer", "header", "main",
          "aside", "figure", "figcaption", "dl", "dt", "dd"}
INLINE_MARKS = {"b": "**", "strong": "**", "i": "*", "em": "*"}
#: Tags of which a heading keeps only the text.
PLAIN_IN_HEADINGS = {*INLINE_MARKS, "br", "a", "img", "code"}
_WS = re.compile(r"\s+")


class _Renderer(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, str]] = []
        self.cur: list[str] = []
        self.hidden = 0
        self.heading = 0
        self.lists: list[list] = []
        self.item_prefix: str | None = None
        self.items: list[int] = []  # columns at which the open list items' text starts
        self.quote = 0
        self.pre: list[str] | None = None
        self.links: list[tuple[int, str]] = []
        self.table: list[list[str]] | None = None
        self.cell: list[str] | None = None

    # inline text ------------------------------------------------------------
    def _text(self) -> str:
        # The only line feeds are those of <br>; two blanks before them make a Markdown line break.
        return "  \n".join(x.strip() for x in "".join(self.cur).strip().split("\n"))

    def flush(self) -> None:
        text = self._text()
        self.cur = []
        if not text:
            return
        if self.heading:
            self.add_block("#" * self.heading + " " + _WS.sub(" ", text), "h")
        else:
            self.add_block(text)

    def add_block(self, text: str, kind: str = "p") -> None:
        """Add a block, with quote marks, and with the mark of its list item or below the item's text."""
        if self.item_prefix is not None:
            pad = " " * len(self.item_prefix)
            text = self.item_prefix + text.replace("\n", "\n" + pad)
            self.item_prefix, kind = None, "li"
        elif self.items:
            text = "\n".join(" " * self.items[-1] + x for x in text.split("\n"))
        if self.quote:
            text = "\n".join("> " * self.quote + x for x in text.split("\n"))
        self.blocks.append((kind, text))

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        if self.pre is not None:
            self.pre.append(data)
        elif self.cell is not None:
            self.cell.append(_WS.sub(" ", data))
        else:
            self.cur.append(_WS.sub(" ", data))

    def _emit(self, s: str) -> None:
        (self.cell if self.cell is not None else self.cur).append(s)

    # tags -------------------------------------------------------------------
    def handle_starttag(self, tag: str, attrs) -> None:
        a = dict(attrs)
        if tag in HIDDEN:
            self.hidden += 1
        elif self.hidden or self.heading and tag in PLAIN_IN_HEADINGS:
            return
        elif tag in BLOCKS:
            self.flush()
        elif len(tag) == 2 and tag[0] == "h" and tag[1] in "123456":
            self.flush()
            self.heading = int(tag[1])
        elif tag in INLINE_MARKS:
            self._emit(INLINE_MARKS[tag])
        elif tag == "br":
            self._emit("\n" if self.cell is None else " ")
        elif tag == "a":
            buf = self.cell if self.cell is not None else self.cur
            self.links.append((len(buf), a.get("href") or ""))
        elif tag == "img":
            self._emit(f"![{a.get('alt') or ''}]({a.get('src') or ''})")
        elif tag in ("ul", "ol"):
            self.flush()
            self.lists.append([tag, 0])
        elif tag == "li":
            self.flush()
            kind = self.lists[-1] if self.lists else ["ul", 0]
            kind[1] += 1
            marker = f"{kind[1]}." if kind[0] == "ol" else "-"
            self.item_prefix = " " * (self.items[-1] if self.items else 0) + marker + " "
            self.items.append(len(self.item_prefix))
        elif tag == "blockquote":
            self.flush()
            self.quote += 1
        elif tag == "hr":
            self.flush()
            self.add_block("---")
        elif tag == "pre":
            self.flush()
            self.pre = []
        elif tag == "code" and self.pre is None:
            self._emit("`")
        elif tag == "table":
            self.flush()
            self.table = []
        elif tag == "tr" and self.table is not None:
            self.table.append([])
        elif tag in ("td", "th") and self.table is not None:
            self.cell = []

    def handle_endtag(self, tag: str) -> None:
        if tag in HIDDEN:
            self.hidden = max(self.hidden - 1, 0)
        elif self.hidden or self.heading and tag in PLAIN_IN_HEADINGS:
            return
        elif tag in BLOCKS:
            self.flush()
        elif len(tag) == 2 and tag[0] == "h" and tag[1] in "123456":
            self.flush()
            self.heading = 0
        elif tag in INLINE_MARKS:
            self._emit(INLINE_MARKS[tag])
        elif tag == "a" and self.links:
            start, href = self.links.pop()
            buf = self.cell if self.cell is not None else self.cur
            label = "".join(buf[start:]).strip()
            del buf[start:]
            buf.append(f"[{label}]({href})")
        elif tag in ("ul", "ol"):
            self.flush()
            if self.lists:
                self.lists.pop()
        elif tag == "li":
            self.flush()
            self.item_prefix = None
            if self.items:
                self.items.pop()
        elif tag == "blockquote":
            self.flush()
            self.quote = max(self.quote - 1, 0)
        elif tag == "pre" and self.pre is not None:
            body = "".join(self.pre).strip("\n")
            self.pre = None
            self.add_block("```\n" + body + "\n```")
        elif tag == "code" and self.pre is None:
            self._emit("`")
        elif tag in ("td", "th") and self.cell is not None and self.table is not None:
            if not self.table:
                self.table.append([])
            self.table[-1].append("".join(self.cell).strip().replace("|", "\\|"))
            self.cell = None
        elif tag == "table" and self.table is not None:
            rows = [r for r in self.table if r]
            self.table = None
            if rows:
                width = max(len(r) for r in rows)
                rows = [r + [""] * (width - len(r)) for r in rows]
                lines = ["| " + " | ".join(rows[0]) + " |", "|" + "---|" * width]
                lines += ["| " + " | ".join(r) + " |" for r in rows[1:]]
                self.add_block("\n".join(lines))

    def handle_comment(self, data: str) -> None:
        return

    def result(self) -> str:
        self.flush()
        out: list[str] = []
        prev = None
        for kind, text in self.blocks:
            if out:
                out.append("\n" if kind == "li" and prev == "li" else "\n\n")
            out.append(text)
            prev = kind
        return "".join(out).strip() + "\n" if out else ""


def html_to_markdown_text(html: str) -> str:
    """Render one XHTML document as Markdown."""
    p = _Renderer()
    p.feed(html)
    p.close()
    return p.result()


class _Headings(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.hidden = 0
        self.level = 0
        self.buf: list[str] = []
        self.found: list[tuple[int, str]] = []

    def handle_starttag(self, tag, attrs):
        if tag in ("head", "script", "style"):
            self.hidden += 1
        elif not self.hidden and len(tag) == 2 and tag[0] == "h" and tag[1] in "123456":
            self.level, self.buf = int(tag[1]), []

    def handle_endtag(self, tag):
        if tag in ("head", "script", "style"):
            self.hidden = max(self.hidden - 1, 0)
        elif self.level and tag == f"h{self.level}":
            self.found.append((self.level, " ".join("".join(self.buf).split())))
            self.level = 0

    def handle_data(self, data):
        if self.level and not self.hidden:
            self.buf.append(data)


def headings_of(html: str) -> list[tuple[int, str]]:
    """(level, text) of every h1–h6 element outside head, script and style, in order."""
    p = _Headings()
    p.feed(html)
    p.close()
    return p.found


HEADINGS = T.ArrayType(T.StructType([T.StructField("level", T.IntegerType()),
                                     T.StructField("text", T.StringType())]))


ARROW_HEADINGS = pa.list_(pa.struct([("level", pa.int32()), ("text", pa.string())]))


@F.arrow_udf(T.StringType())
def _to_markdown(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return mapped(batches, lambda h: None if h is None else html_to_markdown_text(h), pa.string())


@F.arrow_udf(HEADINGS)
def _headings(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return mapped(batches, lambda h: [] if h is None else [{"level": lv, "text": t} for lv, t in headings_of(h)], ARROW_HEADINGS)


def html_to_markdown(col) -> Column:
    return _to_markdown(F.col(col) if isinstance(col, str) else col)


def html_headings(col) -> Column:
    """array<struct<level, text>> of the headings of an XHTML column."""
    return _headings(F.col(col) if isinstance(col, str) else col)
