"""A bounded store of computed values."""

from __future__ import annotations

import sys
from collections.abc import Callable

#: Bytes that one store may take, and the longest key that it keeps.
MOST_BYTES = 64_000_000
LONGEST_KEY = 64
#: What a dictionary takes for an entry beside its key and value.
ENTRY_BYTES = 100


class Remembered(dict):
    """Computes ``compute(key, self)`` for a missing key and keeps it; starts anew when it has ``most_bytes``.

    ``map(remembered.__getitem__, keys)`` looks up many keys without a Python
    frame for each.  Keys longer than ``LONGEST_KEY`` hardly come again and are
    computed each time, so texts without white space don't fill the store.
    """

    def __init__(self, compute: Callable, most_bytes: int = MOST_BYTES) -> None:
        super().__init__()
        self.compute, self.most_bytes, self.bytes = compute, most_bytes, 0

    def __missing__(self, key):
        value = self.compute(key, self)
        if len(key) <= LONGEST_KEY:
            self.bytes += sys.getsizeof(key) + sys.getsizeof(value) + ENTRY_BYTES
            if self.bytes > self.most_bytes:
                self.clear()
                self.bytes = 0
            self[key] = value
        return value
