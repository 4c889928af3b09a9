"""Results and encoders that a Python worker remembers."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

# Words remembered per cache; the common ones come first and stay.
CACHE_WORDS = 600_000
_LONGEST = 64


class WordCache(dict):
    """``compute(word)`` by word: kept for the first ``CACHE_WORDS`` words, computed anew beyond."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self._compute = compute

    def __missing__(self, word: str) -> bytes:
        value = self._compute(word)
        if len(self) < CACHE_WORDS and len(word) <= _LONGEST:
            self[word] = value
        return value


class PerWorker:
    """``make(*arguments)``, made when a Python worker first needs it.

    Broadcast this object: a worker keeps its value, caches included, for all tasks that
    use the same broadcast.
    """

    def __init__(self, make: Callable, *arguments: Any):
        self._make, self._arguments = make, arguments

    def __getstate__(self) -> dict:
        return {"_make": self._make, "_arguments": self._arguments}

    def get(self) -> Any:
        if not hasattr(self, "_made"):
            self._made = self._make(*self._arguments)
        return self._made
