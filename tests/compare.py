"""Comparing a Spark result with an expected row set, order-free and with float tolerance."""

from __future__ import annotations

import datetime
import math


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), repr(x) if isinstance(x, float) else x) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of(df, columns=None):
    columns = columns or df.columns
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def assert_same_rows(got, expected, key_len=None, rel=1e-9):
    """Rows match as multisets; floats compare with a relative tolerance.

    Rows are sorted on the first ``key_len`` columns (all when None), which
    must identify a row.
    """
    got = [tuple(_norm(x) for x in r) for r in got]
    expected = [tuple(_norm(x) for x in r) for r in expected]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    k = key_len or (len(got[0]) if got else 0)
    gs = sorted(got, key=lambda r: _key(r[:k]))
    es = sorted(expected, key=lambda r: _key(r[:k]))
    for g, e in zip(gs, es):
        assert _close(g, e, rel=rel), f"row {g} != expected {e}"
