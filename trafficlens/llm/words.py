"""Word and shingle hashes of many texts at once, as NumPy arrays.

Texts are joined with line feeds into one byte array. A word's hash is a sum
of byte values times powers of an odd number, so all words of a block of bytes are
hashed by one segmented sum; hashes have 64 bits.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
BLOCK = 1 << 17  # bytes hashed at once
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)

#: Separators: ASCII white space, or everything in ASCII but letters and digits.
SPACES = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
NOT_ALNUM = ~((np.arange(256) >= 128) | np.isin(np.arange(256), list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E6C63D0676A9A99)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x9E6D62D06F6A9A9B)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(BLOCK, _BASE, np.uint64), np.full(BLOCK, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts in one lower-cased byte array, each ended by a line feed, and where each begins."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    begins = np.cumsum([0] + [len(text) + 1 for text in texts])
    return LOWER[data], begins


def hashed_words(data: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and its hash; ``data`` ends with a separator."""
    inside = ~separators[data]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if len(inside) and inside[0]:
        starts = np.concatenate([[0], starts])
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    up, down = _powers()
    sums = np.zeros(len(starts), np.uint64)
    for low in range(0, len(data), BLOCK):
        part = data[low : low + BLOCK]
        values = np.where(inside[low : low + BLOCK], _BYTES[part], np.uint64(0)) * up[: len(part)]
        a, b = np.searchsorted(starts, (low, low + len(part)))
        edges = starts[a:b] - low
        if b > a:
            sums[a:b] = np.add.reduceat(values, edges) * down[edges]
        if a:  # the rest of a word that began in an earlier block
            rest = values[: edges[0] if b > a else len(part)].sum(keepdims=True)
            sums[a - 1 : a] += rest * np.uint64(pow(_BASE, low - int(starts[a - 1]), 1 << 64))
    return starts, mixed(sums)


def hashed_runs(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive word hashes."""
    size = max(0, len(words) - width + 1)
    runs = np.full(size, width, np.uint64)
    for i in range(width):
        runs = mixed(runs) + words[i : i + size]
    return mixed(runs)


class HashIndex:
    """Sorted 64-bit hashes that are probed by many hashes at once.

    The upper 20 bits of a hash lead to its place among the sorted keys, so a
    probe reads one or a few neighbouring keys. ``order`` sorts the keys' own data alike.
    """

    _TOP = np.uint64(44)

    def __init__(self, keys: np.ndarray) -> None:
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        counts = np.bincount((keys >> self._TOP).astype(np.int64), minlength=1 << 20)
        self.places = (np.cumsum(counts) - counts).astype(np.int32)
        self.used = counts > 0
        self.crowd = int(counts.max())

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are keys, and their places among the sorted keys."""
        top = (wanted >> self._TOP).view(np.int64)
        rows = np.flatnonzero(self.used[top])
        wanted, at = wanted[rows], self.places[top[rows]]
        for _ in range(self.crowd - 1):
            at = np.where(self.keys[at] < wanted, np.minimum(at + 1, len(self.keys) - 1), at)
        hit = self.keys[at] == wanted
        return rows[hit], at[hit]
