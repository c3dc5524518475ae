"""64-bit names for the words of UTF-8 texts, computed with whole-array operations."""

from __future__ import annotations

import numpy as np

from cdnpulse.llm.common import mix

BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 20


def _letters() -> np.ndarray:
    """A random 64-bit value for each byte; A-Z have the values of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    values[65:91] = values[97:123]
    return values


_LETTERS = _letters()


class _Powers:
    """Powers of the hash base and their inverses, as far as they were needed."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            size = 1 << n.bit_length()
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))


def word_names(text: np.ndarray, blank: np.ndarray, prefixes: tuple[int, ...] = ()) -> list[np.ndarray]:
    """A name for each word in order, and one for its first bytes for each length in `prefixes`.

    `blank` says for each byte value whether it separates words. ASCII letters of either case
    count as equal. Long texts are read piece by piece, each ending between two words.
    """
    names: list[list[np.ndarray]] = [[np.empty(0, np.uint64)] for _ in range(1 + len(prefixes))]
    at = 0
    while at < len(text):
        end = min(len(text), at + _PIECE)
        while end < len(text) and not blank[text[end]]:
            more = np.flatnonzero(blank[text[end : end + _PIECE]])
            end = end + int(more[0]) if len(more) else min(len(text), end + _PIECE)
        part = text[at:end]
        _Powers.reach(len(part) + 1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_LETTERS[part] * _Powers.up[: len(part)])))
        edges = np.flatnonzero(np.diff(np.concatenate(([True], blank[part], [True]))))
        starts, ends = edges[::2], edges[1::2]
        for found, size in zip(names, (len(part), *prefixes), strict=True):
            stops = np.minimum(ends, starts + size)
            found.append(mix((sums[stops] - sums[starts]) * _Powers.down[starts] + (stops - starts).astype(np.uint64)))
        at = end
    return [np.concatenate(x) for x in names]
