"""Bag comparison of result rows, with a relative tolerance on floating-point values."""

from __future__ import annotations

import math
from collections import defaultdict


def _split(row):
    key, floats = [], []
    for v in row:
        (floats if isinstance(v, float) else key).append(v)
    return tuple(key), tuple(floats)


def _close(a, b, rel):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


def assert_same_bag(actual, expected, label="", rel=1e-9):
    """Rows equal as bags; floats may differ by ``rel`` (sums depend on addition order)."""
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    groups = defaultdict(lambda: ([], []))
    for r in actual:
        k, f = _split(tuple(r))
        groups[k][0].append(f)
    for r in expected:
        k, f = _split(tuple(r))
        groups[k][1].append(f)
    for k, (ours, theirs) in groups.items():
        assert len(ours) == len(theirs), f"{label}: key {k}: {len(ours)} rows, expected {len(theirs)}"
        key = lambda t: tuple((x is None, 0.0 if x is None else x) for x in t)
        for a, b in zip(sorted(ours, key=key), sorted(theirs, key=key)):
            assert all(_close(x, y, rel) for x, y in zip(a, b)), f"{label}: key {k}: {a} vs {b}"
