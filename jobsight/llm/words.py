"""Words of texts as 64-bit hashes, computed for whole Arrow batches with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  ``A`` to ``Z`` count as lower case.  A word's hash is
a polynomial over a random value per byte, taken from one running sum over all
bytes of a chunk, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
CHUNK_TEXTS = 4096
_BASE = 0x9E3779B97F4A7C15 | 1
_U = np.uint64


def scramble(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit permutation of ``x`` (the splitmix64 finaliser)."""
    x = x + _U(0x9E3779B97F4A7C15)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTES = np.arange(256)
_SOLID = ~np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_VALUE = scramble(_LOWER.astype(np.uint64))
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for ``n`` positions at least."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


class Words(NamedTuple):
    """Words of the texts ``first`` to ``last`` (exclusive) of a batch, in order."""

    first: int
    last: int
    hashes: np.ndarray  #: uint64 per word
    text: np.ndarray  #: text of the word, counted from ``first``
    lead: np.ndarray  #: the word's first two bytes in lower case, as one number

    def per_text(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.last - self.first)


def words_of(texts: pa.Array) -> Iterator[Words]:
    """The words of ``texts`` (null: no words), in chunks of whole texts of about a megabyte."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + CHUNK_TEXTS, len(texts))
        yield _hashed(data[offsets[first] : offsets[last]], offsets[first:last] - offsets[first], first, last)
        first = last


def _hashed(part: np.ndarray, starts_of_texts: np.ndarray, first: int, last: int) -> Words:
    solid = _SOLID[part]
    joined = np.zeros(len(part) + 1, bool)  # is byte i in the same word as byte i - 1?
    joined[1:-1] = solid[1:] & solid[:-1]
    joined[starts_of_texts] = False
    starts = np.flatnonzero(solid & ~joined[:-1])
    ends = np.flatnonzero(solid & ~joined[1:]) + 1
    power, inverse = _power_tables(len(part) + 1)
    sums = np.zeros(len(part) + 1, np.uint64)
    np.cumsum(_VALUE[part] * power[: len(part)], out=sums[1:])
    hashes = scramble((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    text = np.searchsorted(starts_of_texts, starts, "right") - 1
    lead = _LOWER[part[starts]].astype(np.int64) * 256
    longer = ends - starts > 1
    lead[longer] += _LOWER[part[starts[longer] + 1]]
    return Words(first, last, hashes, text, lead)


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every run of ``size`` words; a shorter text is one shingle of all its words."""
    n = len(words.hashes)
    if not n:
        return words.hashes, words.text
    per_text = words.per_text()
    begin = np.cumsum(per_text) - per_text
    place = np.arange(n) - begin[words.text]
    keep = np.flatnonzero(place <= np.maximum(per_text[words.text] - size, 0))
    text, total = words.text[keep], np.zeros(len(keep), np.uint64)
    for j in range(size):
        at = np.minimum(keep + j, n - 1)
        inside = (keep + j < n) & (words.text[at] == text)
        total = total * _U(_BASE) + np.where(inside, words.hashes[at], _U(0))
    return scramble(total), text
