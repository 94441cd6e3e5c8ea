"""Hashes of all words of many texts at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_U = np.uint64
_BYTE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE, _MIX = _U(0x9E3779B97F4A7C15), _U(0xC2B2AE3D27D4EB4F)
_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes over their whole range."""
    h = (h ^ (h >> _U(32))) * _MIX
    h = (h ^ (h >> _U(29))) * _BASE
    return h ^ (h >> _U(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base)
    powers[0] = 1
    return np.multiply.accumulate(powers)


@dataclass(frozen=True)
class Words:
    """All words of many texts: ``data[starts[i]:stops[i]]``, and for each text the words up to its end."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    upto: np.ndarray

    def hashes(self, head: int = 0) -> tuple[np.ndarray, np.ndarray | None]:
        """64-bit hashes of the words and, with ``head``, of their first ``head`` bytes."""
        # a word's polynomial hash is a difference of running sums, scaled back to its start
        total = np.add.accumulate(_BYTE[self.data] * _powers(_BASE, len(self.data)))
        before, scale = total[self.starts - 1], _powers(_INVERSE, len(self.data))[self.starts]
        first = np.minimum(self.stops, self.starts + head)
        return (mixed((total[self.stops - 1] - before) * scale),
                mixed((total[first - 1] - before) * scale) if head else None)


def split_words(texts: list[bytes], table: bytes, last: np.ndarray | None = None,
                first: np.ndarray | None = None) -> Words:
    """Words of all texts after ``bytes.translate(table)``: runs without ASCII white space.

    A word also ends between a byte that ``last`` marks and one that ``first`` marks (by byte value).
    """
    data = np.frombuffer(b"\n".join([b"", *texts, b""]).translate(table), np.uint8)
    space = _SPACE[data]
    if last is None:
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        starts, stops = edges[0::2], edges[1::2]
    else:
        parted = last[data[:-1]] & first[data[1:]]
        starts = np.flatnonzero(~space[1:] & (space[:-1] | parted)) + 1
        stops = np.flatnonzero(~space[:-1] & (space[1:] | parted)) + 1
    return Words(data, starts, stops, np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts])))


def hashed_words(texts: list[bytes], table: bytes, head: int = 0
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Hashes of all words of ``split_words``, for each text the number of words up to its end, and with
    ``head`` the hashes of each word's first ``head`` bytes."""
    words = split_words(texts, table)
    found, heads = words.hashes(head)
    return found, words.upto, heads
