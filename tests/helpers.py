"""Comparison of Spark results with reference rows, ignoring row order."""

from __future__ import annotations

import datetime


def normalize(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def _order(row):
    return tuple((v is None, repr(v)) for v in row)


def rows_of(rows) -> list[tuple]:
    return sorted((normalize(tuple(r)) for r in rows), key=_order)


def assert_same_rows(got, expected) -> None:
    g, e = rows_of(got), rows_of(expected)
    if g != e:
        only_g = [r for r in g if r not in e][:5]
        only_e = [r for r in e if r not in g][:5]
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected; only got {only_g}; only expected {only_e}")
