"""What a task has worked out for words, kept for when they come again."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any


class KnownWords:
    """Values of words, of which those that don't come again are forgotten.

    Holds up to twice ``limit`` words, beside those of the texts at hand.
    """

    def __init__(self, limit: int):
        self.limit = limit
        self.recent: dict[Any, Any] = {}
        self.older: dict[Any, Any] = {}

    def make_room(self) -> None:
        """To be called before the words of new texts are looked up."""
        if len(self.recent) > self.limit:
            self.older, self.recent = self.recent, {}

    def missing(self, words: Iterable[Any]) -> set[Any]:
        """Those of ``words`` that have no value yet; all others are in ``recent`` afterwards."""
        new = set(words).difference(self.recent)
        again = [w for w in new if w in self.older]
        self.recent.update((w, self.older[w]) for w in again)
        new.difference_update(again)
        return new
