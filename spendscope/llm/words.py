"""Words of a text as 64-bit numbers, worked out for the whole text at once."""

from __future__ import annotations

import numpy as np

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes that belong to a word: letters, digits and all parts of non-ASCII characters.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class _Powers:
    """Powers of the base and of its inverse, as many as the longest text needs."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < count:
            have = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(_BASE, have, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(_INVERSE, have, 1 << 64))])
        return self.up, self.down


_powers = _Powers()


def mixed(values: np.ndarray) -> np.ndarray:
    """Numbers whose high bits depend on all bits of the given ones."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def word_hashes(text: str | None) -> np.ndarray:
    """One number per word of the lower-cased text, in order. Words are runs
    of letters and digits; equal words have equal numbers in every text."""
    return _hashes((text or "").lower().encode("utf-8"))


#: The number of the byte 255, which no text in UTF-8 contains.
MARK = mixed(np.array([255], np.uint64))[0]


def joined_hashes(texts: list[str]) -> np.ndarray:
    """The words' numbers of several texts in a row, two marks before each
    text and two after the last."""
    marks = " \udcff \udcff "
    return _hashes((marks + marks.join(texts) + marks).lower().encode("utf-8", "surrogateescape"))


def _hashes(encoded: bytes) -> np.ndarray:
    raw = np.frombuffer(encoded, np.uint8)
    if not len(raw):
        return np.zeros(0, np.uint64)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = _IN_WORD[raw]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers.upto(len(raw) + 1)
    # A word's sum of byte * base**position, moved to position 0.
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(raw * up[: len(raw)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])
