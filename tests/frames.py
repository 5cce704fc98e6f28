"""Order-insensitive comparison of Spark results with reference rows."""

from __future__ import annotations

import contextlib
import datetime as dt
import decimal
import io
import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row


def plan_text(df: DataFrame) -> str:
    """The physical plan as text."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _norm(value, json_text: bool = False):
    if isinstance(value, Row):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if json_text and isinstance(value, str):
        return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
    return value


def _sort_key(row):
    def k(v):
        if isinstance(v, float):
            return (1, f"{v:.9g}")
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (0 if v is None else 3, str(v))
    return tuple(k(v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalise(rows: Iterable, json_columns: Sequence[int] = ()) -> list[tuple]:
    out = []
    for r in rows:
        vals = list(r)
        out.append(tuple(_norm(v, json_text=i in json_columns) for i, v in enumerate(vals)))
    return sorted(out, key=_sort_key)


def assert_same_rows(actual: Iterable, expected: Iterable, json_columns: Sequence[int] = ()) -> None:
    a = normalise(actual, json_columns)
    e = normalise(expected, json_columns)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for x, y in zip(a, e):
        assert _close(x, y), f"rows differ:\n  spark:     {x}\n  reference: {y}"
