"""Scalar column expressions for text hygiene, all evaluated inside the JVM.

Only :func:`decode_lenient` runs Python (over Arrow batches), because Spark's
decoder replaces bad bytes with U+FFFD and cannot tell them from a real U+FFFD.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.functions.batches import mapped
from scriptorium.functions.unicode import control_class, python_space_chars, unprintable_class


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip(col) -> Column:
    """Python ``str.strip()``: remove leading and trailing Unicode white space."""
    return F.btrim(_c(col), F.lit(python_space_chars()))


def lstrip(col) -> Column:
    return F.ltrim(_c(col), F.lit(python_space_chars()))


def rstrip(col) -> Column:
    return F.rtrim(_c(col), F.lit(python_space_chars()))


def is_blank(col) -> Column:
    """True when null or empty after :func:`strip`."""
    c = _c(col)
    return c.isNull() | (strip(c) == F.lit(""))


def remove_control(col) -> Column:
    """Delete invisible control, format, private-use, surrogate and unassigned characters."""
    return F.regexp_replace(_c(col), control_class(), "")


def remove_unprintable(col) -> Column:
    """Delete non-printable characters, non-space separators included; keep CR, LF, tab."""
    return F.regexp_replace(_c(col), unprintable_class(), "")


def split_tags(col) -> Column:
    """Comma list → array of stripped, non-empty items in order; null → empty array."""
    items = F.transform(F.split(F.coalesce(_c(col), F.lit("")), ",", -1), strip)
    return F.filter(items, lambda x: x != F.lit(""))


def iso_utc(col) -> Column:
    """Timestamp (UTC wall clock) → ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00``."""
    return F.date_format(_c(col), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def iso_literal(ts) -> Column:
    """A Python ``datetime`` (UTC, naive) as the ISO text literal used for created_at."""
    return F.lit(ts.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00")


def thousands_de(col) -> Column:
    """Whole number with '.' as thousands separator: 1234567 → '1.234.567'."""
    return F.translate(F.format_number(_c(col).cast("long"), 0), ",", ".")


def file_name(col) -> Column:
    """Path after the last '/'."""
    return F.regexp_extract(_c(col), r"[^/]*$", 0)


def folder(col) -> Column:
    """Path before the last '/', '' when there is none."""
    return F.regexp_extract(_c(col), r"^(.*)/[^/]*$", 1)


def stem(col) -> Column:
    """Name before its last '.'; the whole name when it has no '.' past its first character."""
    c = _c(col)
    return F.when(c.rlike(r"^.+\.[^.]*$"), F.regexp_extract(c, r"^(.+)\.[^.]*$", 1)).otherwise(c)


def extension(col) -> Column:
    c = _c(col)
    return F.when(c.rlike(r"^.+\.[^.]*$"), F.regexp_extract(c, r"^.+\.([^.]*)$", 1)).otherwise(F.lit(""))


def decode_strict(col) -> Column:
    """Binary → string when the bytes are valid UTF-8, else null."""
    s = _c(col).cast("string")
    return F.when(F.is_valid_utf8(s), s)


@F.arrow_udf(T.StringType())
def decode_lenient(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Binary → string, dropping every byte sequence that is not valid UTF-8."""
    return mapped(batches, lambda b: None if b is None else b.decode("utf-8", "ignore"), pa.string())


#: Stands between the texts of a content.
SEPARATOR = "\u001f"


def content_hash(*cols) -> Column:
    """Lower-hex MD5 of the given texts joined by U+001F, nulls as ''."""
    return F.md5(F.concat_ws(SEPARATOR, *[F.coalesce(_c(c), F.lit("")) for c in cols]))
