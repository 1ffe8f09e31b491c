"""Comparable forms of rows read from Spark or DuckDB."""

from __future__ import annotations

import datetime as dt
import math


def norm(v):
    """A comparable form of a value read from Spark or DuckDB."""
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    return v


def bag(rows) -> list:
    """Rows as a sorted list of normalised tuples (a multiset)."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
