"""Words of a text and 64-bit hashes of words and word windows.

A word is a run of characters other than space and the control characters
0x09 to 0x0D.  In UTF-8 these separators are single bytes that occur in no other
character, so ``bytes.split()`` finds exactly these words.  Hashes are fixed
functions of the bytes: every task and every rerun computes the same ones.
"""

from __future__ import annotations

from functools import cache

import numpy as np

# Java regular expression of one word, for the same split inside Spark SQL.
WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"

_MULTIPLIER = 0x9E3779B97F4A7C15


# Byte values that separate words.
_SEPARATOR = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Texts are hashed in blocks of about this many bytes.
_BLOCK = 1 << 20
# A fixed random number for each byte value; separators count nothing.
_BYTES = np.random.RandomState(20240229).randint(0, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[_SEPARATOR] = 0


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all ``texts``, and the bounds of each text's words.

    A word's hash is a polynomial in its bytes.  The powers run on over a whole
    block of text, and each word's sum is divided by the power at its first byte.
    """
    letters = np.frombuffer(b"\n".join(texts), np.uint8)
    separated = np.concatenate([[True], _SEPARATOR[letters]])
    starts = np.flatnonzero(separated[:-1] & ~separated[1:])
    ends = np.cumsum([len(text) + 1 for text in texts])
    bounds = np.concatenate([[0], np.searchsorted(starts, ends)]).astype(np.int64)
    hashes = np.empty(len(starts), np.uint64)
    cuts = [0, *(np.flatnonzero(np.diff(starts // _BLOCK)) + 1), len(starts)]
    for first, last in zip(cuts[:-1], cuts[1:]):
        if last > first:
            begin = starts[first]
            end = starts[last] if last < len(starts) else len(letters)
            powers, inverses = _powers((end - begin).item())
            sums = _BYTES[letters[begin:end]] * powers[: end - begin]
            within = starts[first:last] - begin
            hashes[first:last] = np.add.reduceat(sums, within) * inverses[within]
    return mixed(hashes), bounds


@cache
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 2**64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        tables.append(np.multiply.accumulate(factors))
    return tuple(tables)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _power_table(max(2 * _BLOCK, 1 << n.bit_length()))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all its bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of ``length`` consecutive words, by start position.

    The hash is a polynomial in the word hashes, built by joining windows of
    doubling length, so its cost grows with the logarithm of the length.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    done, window = 0, None
    block, block_length, factor = hashes, 1, _MULTIPLIER
    rest = length
    while rest:
        if rest & 1:
            part = block[done : done + n]
            window = part.copy() if window is None else window * np.uint64(factor) + part
            done += block_length
        rest >>= 1
        if rest:
            block = block[:-block_length] * np.uint64(factor) + block[block_length:]
            block_length *= 2
            factor = factor * factor % 2**64
    return mixed(window)


def inside(bounds: np.ndarray, length: int) -> np.ndarray:
    """For each word: does a window of ``length`` words from here end in the same text?"""
    return np.arange(bounds[-1]) + length <= np.repeat(bounds[1:], np.diff(bounds))


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a window of ``length`` that begins at one of ``starts``."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(starts + length, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0
