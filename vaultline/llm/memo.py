"""Looking up work that repeats from word to word inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain

#: Rough bytes that an entry takes besides its key's characters.
ENTRY = 200


class Memo(dict):
    """Results by key, computed together for the keys not met before.

    When the next keys would take it past ``size`` bytes, it starts anew from
    the ``pinned`` results, so its memory stays bounded whatever the texts hold.
    """

    def __init__(self, compute: Callable[[list], Iterable], pinned: Mapping | None = None, size: int = 120_000_000):
        super().__init__(pinned or {})
        self.compute, self.pinned, self.size, self.room = compute, pinned or {}, size, size

    def prepare(self, keys: Iterable) -> None:
        keys = set(keys)
        missing = sorted(keys.difference(self))
        if (need := sum(map(len, missing)) + ENTRY * len(missing)) > self.room:
            self.clear()
            self.update(self.pinned)
            self.room = self.size
            missing = sorted(keys.difference(self))
            need = sum(map(len, missing)) + ENTRY * len(missing)
        self.room -= need
        self.update(zip(missing, self.compute(missing)))


def slices(texts: Iterable[str], characters: int = 1_000_000) -> Iterator[list[str]]:
    """The texts in order, in lists of about so many characters; a longer text is a list of its own."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > characters:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def by_parts(texts: Iterable[str], split: Callable[[str], list], memo: Memo, combine: Callable[[Iterable], object]) -> list:
    """For each text ``combine`` of its parts' results, each distinct part being computed once."""
    out = []
    for some in slices(texts):
        parts = [split(text) for text in some]
        memo.prepare(chain.from_iterable(parts))
        out += [combine(map(memo.__getitem__, own)) for own in parts]
    return out
