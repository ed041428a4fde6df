"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _sort_key(row):
    return tuple((v is None, type(v).__name__,
                  round(v, 4) if isinstance(v, float) else v) for v in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and abs(float(a) - float(b)) <= rel * max(
            1.0, abs(float(a)))
    return a == b


def same_rows(actual, expected) -> tuple[bool, str]:
    """True when both row lists hold the same rows, in any order."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    if len(a) != len(b):
        return False, f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(u, v) for u, v in zip(x, y)):
            return False, f"row {x} != expected {y}"
    return True, ""
