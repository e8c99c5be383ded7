"""A memory of short texts that come again and again."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

# Longer texts would fill the memory and hardly return.
MOST_CHARACTERS = 32


class Recent(dict):
    """What ``make`` gives for a text, kept for up to twice ``room`` short texts.

    Once ``room`` texts have been asked for, those not asked for since the last
    such time go. So the memory stays bounded, whatever the texts are.
    """

    def __init__(self, make: Callable[[str], Any], room: int = 300_000):
        super().__init__()
        self.make = make
        self.room = room
        self.older: dict[str, Any] = {}

    def __missing__(self, text: str) -> Any:
        found = self.older.get(text)
        if found is None:
            found = self.make(text)
        if len(text) <= MOST_CHARACTERS:
            if len(self) >= self.room:
                self.older = dict(self)
                self.clear()
            self[text] = found
        return found
