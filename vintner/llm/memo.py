"""A bounded per-process memo for values that recur across texts, such as encoded words."""

from __future__ import annotations

from collections.abc import Callable

# Longer words are worked out each time: they hardly recur, and a text without spaces is a single one.
LONGEST_WORD = 64


class Memo(dict):
    """``memo[key]`` computes a missing value once, and a lookup through ``map(memo.__getitem__, keys)`` stays in C.

    Holds about ``limit`` values at most. Once half of them are new, those not used since the last time go, so values that
    recur often stay.
    """

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self.compute = compute
        self.limit = limit
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.pop(key, None)
        if value is None:
            value = self.compute(key)
        if isinstance(key, (str, bytes)) and len(key) > LONGEST_WORD:
            return value
        if 2 * len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
