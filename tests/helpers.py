"""Comparison helpers: rows as sorted, normalised tuples."""

from __future__ import annotations

import collections
import datetime
import math


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def bag(rows):
    """Rows as a sorted list of normalised tuples (a multiset)."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_key)


def diff(a, b, limit=3):
    ca, cb = collections.Counter(bag(a)), collections.Counter(bag(b))
    return list((ca - cb).items())[:limit], list((cb - ca).items())[:limit]
