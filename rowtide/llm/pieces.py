"""Cutting texts into the pieces that encode on their own, and remembering their ids, for whole slices of texts at once.

Covers texts of ASCII and accented Latin-1 letters, which nearly all pieces
of Western text are; ``usable`` tells which texts these are.
"""

from __future__ import annotations

import numpy as np

from rowtide.llm.text import load8, mix

_LETTER, _DIGIT, _SIGN, _SPACE, _OTHER = range(5)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[33:127], _KIND[48:58], _KIND[[9, 10, 13, 32]] = _SIGN, _DIGIT, _SPACE
_KIND[65:91] = _KIND[97:123] = _KIND[128:192] = _KIND[0xC3] = _LETTER
#: Second bytes of the two signs among the accented letters.
_SIGNS = (0x97, 0xB7)
_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)
_EVEN = np.uint64(0x9E3779B97F4A7C15)


def usable(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts have only letters, digits and signs that ``piece_starts`` knows."""
    bad = _KIND[data] == _OTHER
    lead = np.flatnonzero(data == 0xC3)
    bad[lead] = np.isin(data[np.minimum(lead + 1, len(data) - 1)], _SIGNS)
    out = np.ones(len(offsets) - 1, bool)
    out[np.searchsorted(offsets, np.flatnonzero(bad), side="right") - 1] = False
    return out


def lower_case(data: np.ndarray) -> np.ndarray:
    """The same texts in lower case."""
    capital = (data >= 65) & (data <= 90)
    capital[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    return data + capital.astype(np.uint8) * np.uint8(32)


def piece_starts(data: np.ndarray, offsets: np.ndarray, joins_space: bool) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every piece, and of what follows the last one; and which pieces are white space only.

    Pieces are runs of letters, digits or signs, and English endings such as
    ``'ll``.  With ``joins_space`` a space belongs to the run after it; else each
    digit is a piece.
    """
    n = len(data)
    kind = _KIND[data]
    start = np.zeros(n + 4, bool)
    first = np.zeros(n + 4, bool)
    first[offsets] = True
    start[1:n] = kind[1:] != kind[:-1]
    start |= first
    if joins_space:
        after = np.flatnonzero(start[1:n] & ~first[1:n] & (kind[:-1] == _SPACE)) + 1
        start[after - 1] = True
        start[after[data[after - 1] == 32]] = False
    else:
        start[:n] |= kind == _DIGIT
    quote = np.flatnonzero((data == 39) & start[:n])
    quote = quote[(quote + 1 < n) & ~first[quote + 1]]
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    one, two = padded[quote + 1], padded[quote + 2]
    short = np.isin(one, np.frombuffer(b"stmd", np.uint8))
    pair = (((one == 114) | (one == 118)) & (two == 101)) | ((one == 108) & (two == 108))
    pair &= ~first[quote + 2]
    for size, hit in ((2, short), (3, pair)):
        start[quote[hit] + 1] = False
        start[quote[hit] + size] = True
    at = np.flatnonzero(start[:n])
    return np.append(at, n), kind[np.append(at[1:], n) - 1] == _SPACE


def piece_hashes(data: np.ndarray, at: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each piece."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    word = load8(padded, at) & _MASKS[np.minimum(size, 8)]
    one, two = mix(word + size.astype(np.uint64) * _EVEN), mix(word ^ _EVEN)
    more, done = np.flatnonzero(size > 8), 8
    while len(more):
        word = load8(padded, at[more] + done) & _MASKS[np.minimum(size[more] - done, 8)]
        one[more], two[more] = mix(one[more] * _EVEN + word), mix(two[more] * _EVEN ^ word)
        done += 8
        more = more[size[more] > done]
    return one, two


def ragged(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each start on, so many of each, one after another."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)


class PieceTable:
    """Ids of pieces by their hashes; when there are too many, those not met for longest are forgotten."""

    def __init__(self, most: int):
        self.most, self.turn = most, 0
        self.sorted, self.slot = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.one, self.two = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        self.start, self.size, self.met = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def next_turn(self) -> None:
        """Begin with new texts; what ``find`` has returned before counts no longer."""
        self.turn += 1
        if len(self.one) > self.most:
            keep = np.flatnonzero(self.met > np.median(self.met))
            self.ids = self.ids[ragged(self.start[keep], self.size[keep])]
            self.one, self.two, self.size, self.met = self.one[keep], self.two[keep], self.size[keep], self.met[keep]
            self.start = np.cumsum(self.size) - self.size
            self.slot = np.argsort(self.one)
            self.sorted = self.one[self.slot]

    def find(self, one: np.ndarray) -> np.ndarray:
        """Each piece's slot, or -1."""
        if not len(self.one):
            return np.full(len(one), -1)
        at = np.minimum(np.searchsorted(self.sorted, one), len(self.sorted) - 1)
        return np.where(self.sorted[at] == one, self.slot[at], -1)

    def add(self, one: np.ndarray, two: np.ndarray, ids: np.ndarray, size: np.ndarray) -> None:
        """Add pieces whose first hashes are sorted and new."""
        at, slot = np.searchsorted(self.sorted, one), len(self.one) + np.arange(len(one))
        self.sorted, self.slot = np.insert(self.sorted, at, one), np.insert(self.slot, at, slot)
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(size) - size])
        self.ids, self.size = np.concatenate([self.ids, ids]), np.concatenate([self.size, size])
        self.one, self.two = np.concatenate([self.one, one]), np.concatenate([self.two, two])
        self.met = np.concatenate([self.met, np.full(len(one), self.turn)])
