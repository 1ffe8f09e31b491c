"""Main text of web pages by the distribution of text over lines."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"'<]++|"[^"<]*+"|'[^'<]*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""", re.S)
#: Elements whose content is not marked-up text.
RAW = frozenset("script style title textarea noscript template iframe svg math object xmp noembed noframes".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table
    tbody tfoot thead tr ul caption""".split())
SPACED = frozenset("br td th".split())
#: Elements that never belong to the article.
ASIDE = frozenset("head nav footer aside form menu button select dialog search".split())
#: Elements whose nesting is followed.
HOLDERS = (BLOCKS | ASIDE | {"span"}) - {"hr"}
#: Class and id names of parts around an article; a name counts with words of place or form too, as in 'left-sidebar' or 'ad_box'.
ASIDE_WORDS = frozenset("""ad ads advert advertisement adverts advertising adsense banner sponsor sponsored sponsors promo promotion cookie cookies consent
    gdpr notice notices notification popup modal overlay newsletter subscribe subscription signup login paywall menu nav navbar navigation breadcrumb
    breadcrumbs sidebar widget widgets masthead footer comment comments commentlist respond disqus replies share sharing social related
    recommended recommendations toolbar topbar pagination skip""".split())
FORM_WORDS = frozenset("""site page main top bottom left right upper lower side primary secondary box container wrapper wrap inner outer area block section
    region panel bar list links link items item group row column content header posts post articles buttons icons text""".split())
ASIDE_ROLE = re.compile(r"""role\s*=\s*["']?(?:navigation|banner|contentinfo|complementary|search|dialog|alert|form|menu)\b""", re.I)
NAME = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
#: Elements that pages use to mark their article, by rank: the highest rank on a page counts.
MARKS = {"main": 1, "article": 2}
WINDOW = 3
SURGE = 80
#: What a mark adds to a line with text of its own: too little for a surge without text.
MARKED = 25


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in ASIDE or name == "header" and not in_article:
        return True
    if not attributes or name in ("html", "body", "main", "article"):
        return False
    names = " ".join(a or b or c for a, b, c in NAME.findall(attributes)).split()
    return bool(any(map(_names_aside, names)) or ASIDE_ROLE.search(attributes) or HIDDEN.search(attributes))


def _names_aside(name: str) -> bool:
    """Whether a whole class or id name tells a part beside the article; 'has-sidebar' and 'comments-open' don't."""
    words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))
    return bool(words & ASIDE_WORDS) and words <= ASIDE_WORDS | FORM_WORDS


def text_lines(page: str) -> list[tuple[str, int, int]]:
    """Blocks of visible text, with their characters outside links and the rank of the mark they stand in."""
    lines: list[tuple[str, int, int]] = []
    parts: list[str] = []
    opened: list[tuple[str, int, int]] = [("", 0, 0)]  # element, whether beside the article, mark
    titles: list[int] = []
    in_link = linked = position = 0
    titled = False

    def end_line() -> None:
        nonlocal linked, titled
        text = " ".join("".join(parts).split())
        if text:
            titles.extend([len(lines)] * titled)
            titled = False
            lines.append((text, max(0, len(text) - linked), opened[-1][2]))
        parts.clear()
        linked = 0

    while position < len(page):
        tag = TAG.search(page, position)
        text = page[position:tag.start() if tag else len(page)]
        if text and not opened[-1][1]:
            text = html.unescape(text)
            parts.append(text)
            linked += len(text) * in_link
        if not tag:
            break
        position = tag.end()
        closing, name, attributes = tag.group(1, 2, 3) if tag.group(2) else tag.group(4, 5, 6)
        name = (name or "").lower()
        if name in BLOCKS:
            end_line()
        elif name in SPACED:
            parts.append(" ")
        elif name == "a":
            in_link = int(not closing)
        if closing:
            depth = next((i for i in range(len(opened) - 1, 0, -1) if opened[i][0] == name), 0)
            if depth:
                del opened[depth:]
        elif name in RAW:
            end = None if attributes.endswith("/") else re.compile(rf"</{re.escape(name)}[^>]*>", re.I).search(page, position)
            position = end.end() if end else position if attributes.endswith("/") else len(page)
        elif name in HOLDERS:
            if name in ("p", "li") and opened[-1][0] == name:  # its end tag may be left out
                opened.pop()
            _, beside, mark = opened[-1]
            beside = int(beside or _is_aside(name, attributes, mark > 0))
            opened.append((name, beside, mark if beside else max(mark, MARKS.get(name, 0))))
            titled = titled or name == "h1" and not beside
    end_line()
    for i in reversed(titles):  # a title belongs to the text that follows it
        if i + 1 < len(lines):
            lines[i] = (*lines[i][:2], max(lines[i][2], lines[i + 1][2]))
    return lines


def dense_lines(weights: list[int]) -> Iterator[int]:
    """Places of the lines between a surge and the next dive of the line-block distribution.

    The distribution at a line is the weight of ``WINDOW`` lines from it on. It surges at
    a line of weight where it reaches ``SURGE``, and dives where it is 0.
    """
    inside = False
    for i, weight in enumerate(weights):
        block = sum(weights[i:i + WINDOW])
        inside = block > 0 and (inside or block >= SURGE and weight > 0)
        if inside:
            yield i


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, joined by an empty line.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and
    styles are left out with their markup. Lines weigh as much as they have characters
    outside links, and the text from surge to dive stays. Where a page marks its article,
    marked lines with text of their own weigh a little more, so short ones in it stay; lists of
    links end it all the same. Marked lines and all others have a distribution each, so dense
    text outside the marks stays too, as on pages that mark only teasers, and a few words beside
    a marked article don't join it. A page without a dense place keeps its marked lines, or all
    if it has none. A null or empty page gives ''.
    """
    lines = text_lines(page or "")
    best = max((mark for _, _, mark in lines), default=0)
    added = MARKED if best else 0
    marked = dense_lines([size + added if mark == best and size else 0 for _, size, mark in lines])
    others = dense_lines([size if mark != best else 0 for _, size, mark in lines])
    keep = sorted([*(i for i in marked if lines[i][2] == best), *(i for i in others if lines[i][2] != best)])
    keep = keep or [i for i, (_, _, mark) in enumerate(lines) if mark == best]
    return "\n\n".join(lines[i][0] for i in keep)


@F.arrow_udf(T.StringType())
def extract_main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Main text of each page of an html column; a null page gives ''."""
    for pages in batches:
        yield pa.array([main_text(page) for page in pages.to_pylist()], pa.string())
