"""Splitting texts into words as UTF-8 bytes, without decoding them."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

_UPPER, _LOWER = string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
_CASE = bytes.maketrans(_UPPER, _LOWER)
_KEPT = set(string.digits.encode() + _UPPER + _LOWER) | set(range(128, 256))
_ONLY_WORDS = bytes(b if b in _KEPT else 32 for b in range(256)).translate(_CASE)


def letter_words(text: bytes | None) -> list[bytes]:
    """Runs of digits, ASCII letters and non-ASCII characters, A-Z in lower
    case; a null text has none."""
    return text.translate(_ONLY_WORDS).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """What blanks and the ASCII characters 9 to 13 separate, A-Z in lower
    case; a null text has none."""
    return text.translate(_CASE).split() if text else []


_SEPARATORS = b" \t\n\v\f\r"
_SPACED = bytes(32 if b in _SEPARATORS else b for b in range(256)).translate(_CASE)
_FACTOR = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(0).integers(1, 2 ** 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes of text that are split at once, unless a single word is longer.
PIECE = 1 << 20


@cache
def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base % 2 ** 64, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def _hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes, last bytes and starts of the words that blanks separate.

    Running sums of bytes times powers of a factor hold the hash of every
    word: the difference between its ends, divided by the power at its start."""
    data = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = data != 32
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    n = 1 << len(data).bit_length()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _powers(_FACTOR, n)[:len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(pow(_FACTOR, -1, 2 ** 64), n)[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32), data[ends - 1], starts


def _pieces(text: bytes) -> Iterator[bytes]:
    """``text`` cut at blanks into pieces of about PIECE bytes."""
    start = 0
    while len(text) - start > PIECE:
        end = text.rfind(b" ", start, start + PIECE)
        if end <= start:
            end = text.find(b" ", start + PIECE)
        if end < 0:
            break
        yield text[start:end]
        start = end
    yield text[start:]


def hashed_words(texts: Iterable[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and last bytes of the ``spaced_words`` of all texts, and the
    number of words of each text."""
    found, together, size = [], [], 0
    owners, sizes = [], []  # for each piece: its text and its number of words

    def split() -> None:
        hashes, last, starts = _hashes(b" ".join(together))
        at = np.cumsum([0, *(len(piece) + 1 for piece in together)])
        sizes.append(np.diff(np.searchsorted(starts, at)))
        found.append((hashes, last))
        together.clear()

    n_texts = 0
    for text in texts:
        for piece in _pieces((text or b"").translate(_SPACED)):
            if together and size + len(piece) > PIECE:
                split()
                size = 0
            together.append(piece)
            owners.append(n_texts)
            size += len(piece) + 1
        n_texts += 1
    if not n_texts:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint8), np.zeros(0, np.int64)
    split()
    hashes, last = map(np.concatenate, zip(*found))
    return hashes, last, np.bincount(owners, np.concatenate(sizes), n_texts).astype(np.int64)
