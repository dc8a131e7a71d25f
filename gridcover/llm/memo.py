"""Results remembered by word, and where tokenizer files lie."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from typing import Generic, TypeVar

K, V = TypeVar("K"), TypeVar("V")

#: Words a process remembers at most unless told otherwise, in up to some 250 MB.
REMEMBERED = 1_000_000
#: Longer words are worked out each time.
LONGEST_REMEMBERED = 64


class Memo(dict, Generic[K, V]):
    """A dictionary that works out what it lacks.

    Frequent words come early and cost one look-up each.  When it is full, the
    later half of what it learned makes room.
    """

    def __init__(self, work_out: Callable[[K], V], most: int = REMEMBERED):
        super().__init__()
        self.most = most
        self.work_out = work_out

    def __missing__(self, key: K) -> V:
        return self.remember(key, self.work_out(key))

    def remember(self, key: K, value: V) -> V:
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) >= self.most:
                for late in list(self)[self.most // 2 :]:
                    del self[late]
            self[key] = value
        return value

    def all(self, keys: Iterable[K]) -> list[V]:
        return list(map(self.__getitem__, keys))


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
