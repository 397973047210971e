"""Vectorised word hashes of one text, shared by the operators that compare word sequences.

A text is handled as UTF-8 bytes.  Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
Every word gets a 64-bit hash that depends on its bytes alone, so equal words meet on any executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PIECE = 1 << 18
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.r_[_U(1), np.full(n - 1, base, np.uint64)], dtype=np.uint64)


def _byte_values() -> np.ndarray:
    """A random-looking odd value for each byte, the same for both cases of A-Z."""
    values = scramble(np.arange(1, 257, dtype=np.uint64)) | _U(1)
    values[65:91] = values[97:123]
    return values


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers one to one."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_VALUES = _byte_values()
_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False
_UP = _powers(_BASE, PIECE)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), PIECE)


def _pieces(data: bytes) -> Iterator[bytes]:
    """Cut at white space into pieces of about PIECE bytes; only a longer word makes a longer piece."""
    while len(data) > PIECE:
        cut = max(data.rfind(space, 0, PIECE) for space in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c"))
        if cut <= 0:
            rest = data[PIECE:]
            after = [p for p in (rest.find(s) for s in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c")) if p >= 0]
            cut = PIECE + min(after) if after else len(data)
        yield data[:cut]
        data = data[cut:]
    yield data


def _piece_hashes(data: bytes) -> np.ndarray:
    raw = np.frombuffer(data, np.uint8)
    up, down = (_UP, _DOWN) if len(raw) <= PIECE else (
        _powers(_BASE, len(raw)), _powers(pow(_BASE, -1, 1 << 64), len(raw)))
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = _IS_WORD[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_VALUES[raw] * up[:len(raw)], out=total[1:])
    # The sum over a word, divided by the power at its start: the same wherever the word stands.
    return scramble((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each word of ``text``, in order; none for a null or blank text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    parts = [_piece_hashes(piece) for piece in _pieces(data) if piece]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    last = len(words) - size + 1
    out = np.full(last, size, np.uint64)
    for k in range(size):
        out = scramble(out * _U(_BASE) + words[k:k + last])
    out = np.sort(out)
    return out[np.r_[True, out[1:] != out[:-1]]]
