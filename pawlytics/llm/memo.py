"""A bounded store of results per text fragment, kept by each Python worker."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any


class Memo(dict):
    """``memo[fragment]`` computes a fragment's result and keeps it while it is in use.

    Words repeat, so most fragments of a corpus are looked up instead of
    computed. Once ``most`` fragments are held, ``trim`` sets them aside as the
    earlier generation, from which those still in use return. Fragments longer
    than ``longest`` characters are never kept. Both bounds concern memory
    alone: results do not depend on them.
    """

    def __init__(self, compute: Callable[[str], Any], most: int = 600_000, longest: int = 64):
        super().__init__()
        self.compute, self.most, self.longest = compute, most, longest
        self.earlier: dict[str, Any] = {}

    def __missing__(self, fragment: str) -> Any:
        result = self.earlier.get(fragment)
        if result is None:
            result = self.compute(fragment)
        if len(fragment) <= self.longest:
            self[fragment] = result
        return result

    def trim(self) -> None:
        if len(self) >= self.most:
            self.earlier = dict(self)
            self.clear()
