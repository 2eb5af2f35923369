"""Words and word windows as 64-bit codes, for code that runs inside tasks.

A word is a run of ASCII letters, digits and characters outside ASCII; A-Z are
lower-cased first.  A word's code is a polynomial of its bytes modulo 2**64,
read off running sums over the whole text, and every process agrees on it.
"""

from __future__ import annotations

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15
_STEP = np.uint64(_MULTIPLIER)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble codes so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_IN_WORD = ((_BYTES >= 48) & (_BYTES <= 57) | (_LOWER >= 97) & (_LOWER <= 122) | (_BYTES >= 128)).astype(np.int8)
_VALUES = mix(_LOWER.astype(np.uint64) + np.uint64(1))


class _Powers:
    """The multiplier's powers and their inverses, as many as the longest text has needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def grow(self, n: int) -> None:
        if n > len(self.up):
            size = 1 << n.bit_length()
            for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 1 << 64))):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))


_powers = _Powers()


class Words:
    """A text's words: their ``codes``, and the bytes of any of them on demand."""

    def __init__(self, text: str | None) -> None:
        self.raw = (text or "").encode()
        data = np.frombuffer(self.raw, np.uint8)
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = _IN_WORD[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        _powers.grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * _powers.up[: len(data)], out=sums[1:])
        self.codes = mix((sums[self.ends] - sums[self.starts]) * _powers.down[self.starts])

    def __len__(self) -> int:
        return len(self.starts)

    def spelled(self, start: int, end: int) -> list[bytes]:
        """The lower-cased words from position ``start`` up to ``end``."""
        return [self.raw[a:b].lower() for a, b in zip(self.starts[start:end], self.ends[start:end], strict=True)]


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """One code for every ``width`` consecutive words, by the first word's position."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = codes[:n].copy()
    for j in range(1, width):
        out *= _STEP
        out += codes[j : n + j]
    return mix(out)


def shingle_codes(text: str | None, width: int) -> np.ndarray:
    """Codes of a text's word windows; a shorter text, if it has words, is one window."""
    codes = Words(text).codes
    return window_codes(codes, min(width, len(codes))) if len(codes) else codes
