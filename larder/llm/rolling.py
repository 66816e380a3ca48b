"""Hashes of all substrings of one length, and the runs of substrings that share an anchor."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Anchors are the smallest hashes of so many bytes.
GRAM = 32
#: Longer texts are looked at in overlapping parts of this many bytes.
PART = 1 << 22
BASE = 0x9E3779B97F4A7C15
PLACE = np.uint64((1 << 24) - 1)


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each byte, and the powers of the base and of its inverse modulo 2**64."""

    def powers(base: int) -> np.ndarray:
        steps = np.full(PART + 4096, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1), powers(BASE), powers(pow(BASE, -1, 1 << 64))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def _sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``_hash`` gets the hash of any stretch."""
    letters, powers, _ = _tables()
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters[data] * powers[: len(data)], out=out[1:])
    return out


def _hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return _mixed((sums[end] - sums[start]) * _tables()[2][start])


def substring_hashes(data: bytes, length: int) -> np.ndarray:
    """Hash of every substring of ``length`` bytes."""
    sums = _sums(np.frombuffer(data, np.uint8))
    n = len(data) - length + 1
    return _mixed((sums[length:] - sums[:n]) * _tables()[2][:n])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, 1).reshape(-1)
    backward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
    return np.minimum(backward[: n - width + 1], forward[width - 1 : n])


def anchored_runs(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group the starts of all substrings of ``length`` bytes into runs with one anchor.

    The anchor of a substring is the first of its smallest ``GRAM``-byte hashes,
    so equal substrings have equal anchors wherever they stand. Returns each
    run's anchor hash, a hash of all its bytes, its first start and its number of
    starts.
    """
    out = []
    for begin in range(0, max(len(data) - length + 1, 0), PART):
        part = np.frombuffer(data, np.uint8)[begin : begin + PART + length - 1]
        sums, n = _sums(part), len(part) - GRAM + 1
        grams = _mixed((sums[GRAM:] - sums[:n]) * _tables()[2][:n])
        anchors = (_least(grams & ~PLACE | np.arange(n, dtype=np.uint64), length - GRAM + 1) & PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        size = np.diff(first, append=len(anchors))
        anchor = anchors[first]
        whole = _hash(sums, first, first + size + length - 1)
        whole = _mixed(whole + (size * 4096 + anchor - first).astype(np.uint64))
        out.append((grams[anchor], whole, first + begin, size))
    if not out:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(map(np.concatenate, zip(*out)))
