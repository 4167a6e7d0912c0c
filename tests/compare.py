"""Order-insensitive comparison of a Spark result with DuckDB rows."""

from __future__ import annotations

import datetime
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x) if not isinstance(x, tuple) else (False, "t", repr(x)) for x in row)


def normalise(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_rows, ordered: bool = False):
    got = [tuple(r) for r in spark_df.collect()]
    want = [tuple(r) for r in duck_rows]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        w = [tuple(_norm(v) for v in r) for r in want]
    else:
        g, w = normalise(got), normalise(want)
    for i, (x, y) in enumerate(zip(g, w)):
        assert close(x, y), f"row {i}: {x} != {y}"
