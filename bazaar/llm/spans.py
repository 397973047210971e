"""Words of many texts at once, as spans of one byte buffer."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bazaar.llm.hashing import scramble

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_VALUES = scramble(np.arange(1, 257, dtype=np.uint64)) | _U(1)

#: Bytes that are not ASCII white space.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[9, 10, 11, 12, 13, 32]] = False
#: ASCII letters and digits, and every byte of other characters.
LETTERS = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[_U(1), np.full(n - 1, base, np.uint64)], dtype=np.uint64)


@dataclass
class Words:
    """Where the words of some texts start and end in ``data``, and ``row``, the text of each word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray

    def hashes(self, *most: int | None) -> list[np.ndarray]:
        """For each of ``most``, the 64-bit hashes of the words' first so many bytes; None takes whole words."""
        size = 1 << max(len(self.data), 1).bit_length()
        up, down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_VALUES[self.data] * up[:len(self.data)], out=total[1:])
        before, shift, out = total[self.starts], down[self.starts], []
        for n in most:
            ends = self.ends if n is None else np.minimum(self.ends, self.starts + n)
            # The sum over a word, divided by the power at its start: the same wherever the word stands.
            out.append(scramble((total[ends] - before) * shift + (ends - self.starts).astype(np.uint64)))
        return out


def split_words(texts: pa.Array, inside: np.ndarray = NOT_BLANK) -> Words:
    """Runs of the bytes that ``inside`` marks; a null text has none, and no word spans two texts."""
    texts = pc.fill_null(texts, "")
    edges = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset).astype(np.int64) if (
        len(texts)) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]]
    edges = edges - edges[0]
    word = inside[data]
    fresh, last = np.ones(len(data) + 1, bool), np.ones(len(data) + 1, bool)
    fresh[1:-1] = ~word[:-1]
    last[:-2] = ~word[1:]
    fresh[edges], last[edges[edges > 0] - 1] = True, True
    starts, ends = np.flatnonzero(word & fresh[:-1]), np.flatnonzero(word & last[:-1]) + 1
    return Words(data, starts, ends, np.searchsorted(edges, starts, "right") - 1)
