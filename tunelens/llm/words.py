"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

Hashing works on the UTF-8 bytes of a column, so a batch of documents costs a
few array passes instead of one Python call for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_CHUNK = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _CHUNK + 1), _powers(_INVERSE, _CHUNK + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, and the code of each after folding A-Z to a-z."""

    member: np.ndarray
    codes: np.ndarray

    @classmethod
    def excluding(cls, separators: bytes, folded: bool = True) -> WordRule:
        """Words are runs of anything but ``separators`` (ASCII), if ``folded`` after A-Z became a-z."""
        fold = np.arange(256)
        fold[65:91] += 32 * folded
        member = np.ones(256, dtype=bool)
        member[list(separators)] = False
        return cls(member[fold], _BYTE_CODES[fold])


#: Runs of letters, digits and every non-ASCII character.
ALPHANUMERIC = WordRule.excluding(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
#: Runs of anything but ASCII white space.
SPACED = WordRule.excluding(b" \t\n\x0b\x0c\r")
#: The same with capital letters as they are.
WRITTEN = WordRule.excluding(b" \t\n\x0b\x0c\r", folded=False)


@dataclass(frozen=True)
class Words:
    """Word hashes of a column, with the first word of each document in ``first``.

    ``heads`` has the hashes of the words' first bytes, if asked for.
    """

    hashes: np.ndarray
    first: np.ndarray
    heads: np.ndarray | None = None

    def of(self, row: int) -> np.ndarray:
        return self.hashes[self.first[row]:self.first[row + 1]]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def shingles(self, width: int, short: bool = True) -> Words:
        """Hashes of every ``width`` consecutive words of a document.

        With ``short``, a document with fewer words has its whole sequence as
        its one shingle; without, it has none. Repeats are kept.
        """
        total = np.zeros(len(self.hashes), dtype=np.uint64)
        for place in range(min(width, len(total))):
            total[:len(total) - place] += mix(self.hashes[place:] + np.uint64(place + 1))
        total = mix(total)
        counts = self.counts
        keep = np.arange(len(total)) < np.repeat(self.first[1:] - (width - 1), counts)
        sizes = np.maximum(counts - (width - 1), 0)
        if short:
            for row in np.flatnonzero((counts > 0) & (counts < width)):
                start = self.first[row]
                own = self.hashes[start:self.first[row + 1]]
                total[start] = mix(np.sum(mix(own + np.arange(1, len(own) + 1, dtype=np.uint64)), keepdims=True))[0]
                keep[start] = True
                sizes[row] = 1
        return Words(total[keep], np.concatenate([[0], np.cumsum(sizes)]))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offset in them; null is empty."""
    column = column.fill_null("") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def sliced(batches: Iterator[pa.RecordBatch], column: int = 1, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in parts with at most ``most`` bytes of text each, or one row, so that long texts need no more memory."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
            yield batch.slice(row, last - row)
            row = last


def hash_words(column: pa.Array, rule: WordRule, head: int = 0) -> Words:
    """Hash every word of every text in ``column``, and the first ``head`` bytes of each if above 0."""
    data, offsets = text_bytes(column)
    size = len(data)
    inside = np.zeros(size + 2, dtype=bool)
    inside[1:-1] = rule.member[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < size)]
    begins[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(begins), dtype=np.uint64)
    heads = np.empty_like(hashes) if head else None
    word = 0
    while word < len(begins):
        start = begins[word]
        last = max(word + 1, int(np.searchsorted(ends, start + _CHUNK, side="right")))
        count = int(ends[last - 1] - start)
        up, down = (_UP, _DOWN) if count <= _CHUNK else (_powers(_BASE, count + 1), _powers(_INVERSE, count + 1))
        sums = np.zeros(count + 1, dtype=np.uint64)
        np.cumsum(rule.codes[data[start:start + count]] * up[:count], out=sums[1:])
        left, right = begins[word:last] - start, ends[word:last] - start
        hashes[word:last] = mix((sums[right] - sums[left]) * down[left] + (right - left).astype(np.uint64))
        if head:
            heads[word:last] = mix((sums[np.minimum(right, left + head)] - sums[left]) * down[left])
        word = last
    return Words(hashes, np.searchsorted(begins, offsets).astype(np.int64), heads)


def hash_phrase(text: str, rule: WordRule) -> np.ndarray:
    """Word hashes of one text."""
    return hash_words(pa.array([text], pa.string()), rule).hashes
