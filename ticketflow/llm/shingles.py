"""Word shingles of texts as 64-bit hashes, computed for many texts at once with numpy.

Words are runs of bytes other than space, tab and line breaks, with A to Z in lower case. A
text's set holds its distinct runs of ``n`` words; a text with fewer words has its whole word
sequence as one shingle, a text without words an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
_random = np.random.Generator(np.random.PCG64(20240607))
LETTER = _random.integers(1, 2**63, 256, dtype=np.uint64)
LETTER[65:91] = LETTER[97:123]
PLACE = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = int(PLACE[0])
#: Bytes hashed in one go; a longer text is hashed on its own.
STEP = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.empty(n, np.uint64)
    out[0] = 1
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done : done + more] = out[:more] * np.uint64(pow(base, done, 2**64))
        done += more
    return out


class _Powers:
    """Powers of the base and of its inverse, grown as longer inputs come."""

    up = _powers(BASE, 1)
    down = _powers(BASE, 1)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, STEP + 1)
            cls.up, cls.down = _powers(BASE, size), _powers(pow(BASE, -1, 2**64), size)
        return cls.up[:n], cls.down[:n]


def _hash_span(data: np.ndarray, bounds: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """The shingle set of each text ``data[bounds[i]:bounds[i + 1]]``."""
    texts = len(bounds) - 1
    if not len(data):
        yield from (np.empty(0, np.uint64) for _ in range(texts))
        return
    up, down = _Powers.get(len(data) + 1)
    solid = ~SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    before = np.concatenate(([False], solid[:-1])) & ~first[:-1]
    after = np.concatenate((solid[1:], [False])) & ~first[1:]
    starts, ends = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(LETTER[data] * up[:-1], dtype=np.uint64)))
    words = mix((total[ends] - total[starts]) * down[starts])
    of_text = np.searchsorted(starts, bounds)
    runs = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        runs += words[k : k + len(runs)] * PLACE[k]
    runs = mix(runs)
    for lo, hi in zip(of_text[:-1].tolist(), of_text[1:].tolist(), strict=True):
        if hi - lo >= n:
            yield np.unique(runs[lo : hi - n + 1])
        elif hi > lo:
            yield mix((words[lo:hi] * PLACE[: hi - lo]).sum(dtype=np.uint64, keepdims=True) + np.uint64(hi - lo))
        else:
            yield np.empty(0, np.uint64)


def shingle_sets(texts: pa.Array, n: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text (a null text counts as empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + STEP, side="right")) - 1)
        to = min(to, len(texts))
        yield from _hash_span(data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at], n)
        at = to
