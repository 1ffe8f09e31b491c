"""Unicode character classes for Java regular expressions that follow Python's tables.

Spark evaluates regular expressions with ``java.util.regex``, whose Unicode data follow
the JVM (Unicode 13 on Java 17). The cleaning rules are defined on Unicode 15.1 general
categories (Python 3.13's :mod:`unicodedata`) and on Python's notion of white space,
digits and word characters.

A class written out as hundreds of explicit ranges is exact but slow in Java (each
character walks the whole union). So each class is the JVM's own property class (one
table lookup per character) corrected by the code points on which the two tables
disagree. The disagreement is measured once per process by running the JVM's regex over
every code point Python classifies; it is small (e.g. the 5,945 characters assigned
after Unicode 13) and only consulted for characters the property class already matched.
Executors are assumed to run the same Java version as the driver.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

UNICODE_VERSION = unicodedata.unidata_version

CONTROL_CATEGORIES = ("Cc", "Cf", "Co", "Cs", "Cn")
SEPARATOR_CATEGORIES = ("Zs", "Zl", "Zp")


def _ranges(cps) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for cp in sorted(cps):
        if out and out[-1][1] == cp - 1:
            out[-1] = (out[-1][0], cp)
        else:
            out.append((cp, cp))
    return out


def fmt_ranges(cps) -> str:
    """Class body (no brackets) listing the given code points as ``\\x{..}`` ranges."""
    parts = []
    for a, b in _ranges(cps):
        parts.append(f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}")
    return "".join(parts)


def _jvm():
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    if sc is None:
        raise RuntimeError("start a SparkSession before building Unicode-exact patterns")
    return sc._jvm


def _disagreement(pred, java_body: str) -> tuple[str, str]:
    """(chars Python puts in the set but the JVM does not, and the reverse)."""
    inside, outside = [], []
    for cp in range(sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        (inside if pred(cp) else outside).append(chr(cp))
    pattern = _jvm().java.util.regex.Pattern
    missing = pattern.compile(f"[{java_body}]").matcher("".join(inside)).replaceAll("")
    extra = pattern.compile(f"[^{java_body}]").matcher("".join(outside)).replaceAll("")
    return missing, extra


def _exact(pred, java_body: str, keep: str = "") -> str:
    missing, extra = _disagreement(lambda cp: chr(cp) not in keep and pred(cp), java_body)
    not_in = "".join(f"&&[^{body}]" for body in (fmt_ranges(ord(c) for c in keep),
                                                 fmt_ranges(ord(c) for c in extra)) if body)
    cls = f"[{java_body}{not_in}]"
    if missing:
        # One nested class: Java repeats an alternative by recursion, which a long word overflows.
        cls = f"[{cls}[{fmt_ranges(ord(c) for c in missing)}]]"
    return cls


def _cat(cp: int) -> str:
    return unicodedata.category(chr(cp))


@functools.lru_cache(maxsize=None)
def control_class() -> str:
    """C* characters of Unicode 15.1 (unassigned included) except LF and tab."""
    return _exact(lambda cp: _cat(cp) in CONTROL_CATEGORIES, r"\p{C}", keep="\n\t")


@functools.lru_cache(maxsize=None)
def unprintable_class() -> str:
    """C* and Z* characters of Unicode 15.1 except U+0020, CR, LF and tab."""
    return _exact(lambda cp: _cat(cp) in CONTROL_CATEGORIES + SEPARATOR_CATEGORIES,
                  r"\p{C}\p{Z}", keep=" \r\n\t")


@functools.lru_cache(maxsize=None)
def space_class() -> str:
    """Python white space (``str.isspace``): what ``str.strip()`` removes."""
    return _exact(lambda cp: chr(cp).isspace(), r"\t-\r\x{1C}-\x{1F}\x{85}\p{Z}")


@functools.lru_cache(maxsize=None)
def digit_class() -> str:
    """Decimal digits, category Nd of Unicode 15.1 (Python's ``\\d``)."""
    return _exact(lambda cp: _cat(cp) == "Nd", r"\p{Nd}")


@functools.lru_cache(maxsize=None)
def word_class() -> str:
    """Python's word characters (``\\w``): letters, numbers and underscore."""
    return _exact(lambda cp: chr(cp).isalnum() or cp == 0x5F, r"\p{L}\p{N}_")


@functools.lru_cache(maxsize=None)
def python_space_chars() -> str:
    """The characters Python's ``str.strip()`` removes (29 code points)."""
    return "".join(chr(cp) for cp in range(sys.maxunicode + 1) if chr(cp).isspace())
