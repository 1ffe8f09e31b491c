"""The text of undecoded rich-text (RTF) files."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN = re.compile(r"\\(?P<word>[A-Za-z]+)(?P<number>-?\d+)? ?|\\'(?P<code>[0-9A-Fa-f]{2})|\\(?P<symbol>.)|(?P<brace>[{}])|(?P<plain>[^\\{}\r\n]+)", re.S)
# Control words and symbols that stand for characters.
CHARACTERS = {
    "par": "\n", "line": "\n", "\n": "\n", "\r": "\n", "tab": "\t", "\\": "\\", "{": "{", "}": "}", "~": "\u00a0", "_": "\u2011",
    "emdash": "\u2014", "endash": "\u2013", "bullet": "\u2022", "lquote": "\u2018", "rquote": "\u2019", "ldblquote": "\u201c", "rdblquote": "\u201d",
}
# Groups that start with one of these hold no text of the document.
WITHOUT_TEXT = {"*", "fonttbl", "colortbl", "stylesheet", "info", "pict"}


def _windows_character(code: int) -> str:
    """Character of code page 1252; its five unused codes are control characters."""
    return bytes([code]).decode("cp1252", "ignore") or chr(code)


def rtf_text(source: str) -> str:
    """The document text of an RTF file.

    A Unicode character replaces the characters after it that older readers show in its place (one,
    unless ``\\uc`` says otherwise). What follows the outermost group isn't read; halves of
    a surrogate pair that stand alone are dropped.
    """
    out: list[str] = []
    outer: list[tuple[bool, int]] = []
    silent, stand_ins, skip = False, 1, 0
    for token in TOKEN.finditer(source):
        word, brace = token["word"] or token["symbol"], token["brace"]
        text = token["plain"] or CHARACTERS.get(word, "")
        if token["code"]:
            text = _windows_character(int(token["code"], 16))
        if brace == "{":
            outer.append((silent, stand_ins))
        elif brace and outer:
            silent, stand_ins = outer.pop()
            if not outer:
                break
        if brace or token["word"]:
            skip = 0
        if word in WITHOUT_TEXT:
            silent = True
        elif word == "uc":
            stand_ins = int(token["number"] or 1)
        elif word == "u" and token["number"]:
            text = chr(int(token["number"]) % 65536)
        shown, skip = text[skip:], max(0, skip - len(text))
        if not silent:
            out.append(shown)
        if word == "u":
            skip = stand_ins
    return "".join(out).encode("utf-16-le", "surrogatepass").decode("utf-16-le", "ignore")


@F.pandas_udf(T.StringType())
def text_of_rtf(source: pd.Series) -> pd.Series:
    """RTF source → document text, null stays null."""
    return source.map(rtf_text, na_action="ignore")
