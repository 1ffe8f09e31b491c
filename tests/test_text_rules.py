"""Text rules as Spark expressions against plain-Python statements of the same rules,
on the stored documents and on hand-made odd strings."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from scriptorium.functions import markdown as md
from scriptorium.functions.text import remove_control, remove_unprintable, split_tags, strip
from scriptorium.operators.windows import word_tokens
from scriptorium.plans import documents

# Made-up strings for the test: odd white space, controls, format and unassigned characters.
ODD = [
    "", " ", "\t\n", "  a  ", " x ", "​x​", "﻿y﻿", "\x1c\x1dz\x1e\x1f",
    "\x85w\x85", "a­b", "é", "\U0001f600 \U0001fae8", "\U000e0001tag", "pua", "͸unassigned",
    "\r\nline\r\n", "　ideo　", "x᠎y", "⁦iso⁩",
]


def _one_col(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")


def test_strip_is_python_strip(spark):
    df = _one_col(spark, ODD + [None])
    got = dict(df.select("i", strip("s").alias("o")).collect())
    for i, v in enumerate(ODD + [None]):
        assert got[i] == (None if v is None else v.strip()), repr(v)


def test_remove_control_and_unprintable(spark):
    df = _one_col(spark, ODD)
    rows = df.select("i", remove_control("s").alias("a"), remove_unprintable("s").alias("b")).collect()
    for r in rows:
        assert r.a == "".join(c for c in ODD[r.i] if c in "\n\t" or unicodedata.category(c)[0] != "C")
        assert r.b == "".join(c for c in ODD[r.i] if c in "\r\n\t" or c.isprintable())


def test_split_tags(spark):
    df = spark.createDataFrame([(1, " a, b ,,c, ,a "), (2, None), (3, ",,")], "i int, t string")
    got = {r.i: r.tags for r in df.select("i", split_tags("t").alias("tags")).collect()}
    assert got == {1: ["a", "b", "c", "a"], 2: [], 3: []}


CLEANED = [
    ("##Titel\ntext\n-eins\n-zwei\n\n\n3.drei", "## Titel\ntext\n\n- eins\n- zwei\n\n3. drei\n"),
    ("\n\n  text  \n\n\n\nmore\t\n\n", "  text\n\nmore\n"),
    ("a\n  *  x \n  12.y\n # h", "a\n\n  * x\n  12. y\n\n# h\n"),
    ("---\n**b**\n-5\n1.5", "- --\n* *b**\n- 5\n1. 5\n"),
    ("a\u2028b\r\nc\u200bd", "a\nb\ncd\n"),
    ("#\n#", "# \n\n# \n"),
    ("", ""),
    (None, None),
]


def test_clean_markdown_examples(spark):
    df = _one_col(spark, [text for text, _ in CLEANED])
    got = dict(df.select("i", md.clean_markdown("s")).collect())
    assert [got[i] for i in range(len(CLEANED))] == [want for _, want in CLEANED]


def test_clean_markdown_twice_changes_nothing(spark, small):
    once = documents.clean_markdown(spark, small)
    assert once.count() and once.where(md.clean_markdown("markdown") != F.col("markdown")).isEmpty()


def test_markdown_to_text_examples(spark):
    pairs = [
        ("# Titel\n\n- eins **fett** und _kursiv_\n", "Titel\n- eins fett und kursiv"),
        ("vor [Text](ziel) nach ![Bild](b.png)\n", "vor  nach"),
        ("`code` und ```mehr```\n", "code und mehr"),
        ("[nur](link)\nx\n", "\nx"),
        ("", ""),
    ]
    got = dict(_one_col(spark, [a for a, _ in pairs]).select("i", md.markdown_to_text("s")).collect())
    assert [got[i] for i in range(len(pairs))] == [b for _, b in pairs]


def test_word_tokens(spark):
    df = spark.createDataFrame([("Das § 12 ist_gut, oder?  Ja!\nété",)], "t string")
    assert df.select(word_tokens("t")).first()[0] == ["Das", "§", "12", "ist_gut", ",", "oder", "?", "Ja", "!", "été"]


def test_long_word_is_one_token(spark):
    df = spark.createDataFrame([("ä" * 100_000 + " b",)], "t string")
    assert [len(t) for t in df.select(word_tokens("t")).first()[0]] == [100_000, 1]
