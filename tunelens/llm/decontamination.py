"""Benchmark passages in training documents, found by greedy string tiling."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm.storage import checkpointed, map_batches
from tunelens.llm.words import ALPHANUMERIC, Words, hash_words, sliced

#: Fewest words in a row that count as a match.
SEED_WORDS = 5


def tile(pairs: np.ndarray, seed: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling of one document and one test item.

    ``pairs`` has the places (in the document, in the item) where ``seed``
    words agree. The longest match is marked first; what it overlaps is cut,
    and the rest competes again, until no match of ``seed`` words is left.
    Returns tiles as (place in the document, place in the item, words).
    """
    order = np.lexsort((pairs[:, 0], pairs[:, 0] - pairs[:, 1]))
    doc, item = pairs[order].T
    breaks = np.flatnonzero((np.diff(doc) != 1) | (np.diff(item) != 1)) + 1
    starts = np.concatenate([[0], breaks])
    matches = defaultdict(list)
    for at, count in zip(starts.tolist(), np.diff(np.append(starts, len(doc))).tolist(), strict=True):
        matches[count + seed - 1].append((int(doc[at]), int(item[at])))
    taken, tiles = (set(), set()), []
    while matches:
        length = max(matches)
        for places in sorted(matches.pop(length)):
            free = [k for k in range(length) if places[0] + k not in taken[0] and places[1] + k not in taken[1]]
            if len(free) == length:
                tiles.append((*places, length))
                taken[0].update(range(places[0], places[0] + length))
                taken[1].update(range(places[1], places[1] + length))
                continue
            for run in np.split(free, np.flatnonzero(np.diff(free) != 1) + 1):
                if len(run) >= seed:
                    matches[len(run)].append((places[0] + int(run[0]), places[1] + int(run[0])))
    return tiles


@dataclass(frozen=True)
class TestItems:
    """Every seed of a block of test items, sorted by hash, with its item and place.

    An item with fewer words than a seed is one seed of its own length.
    """

    ids: list
    sizes: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def index(cls, ids: list, texts: pa.Array, seed: int) -> TestItems:
        words = hash_words(texts, ALPHANUMERIC)
        seeds = words.shingles(seed)
        order = np.argsort(seeds.hashes, kind="stable")
        item = np.repeat(np.arange(len(ids)), seeds.counts)
        place = np.arange(len(item)) - seeds.first[item]
        return cls(ids, words.counts, seeds.hashes[order], item[order], place[order])

    def shared(self, words: Words, seed: int) -> Iterator[tuple[int, int, np.ndarray]]:
        """Document, item and their shared seeds' places, for all that share any."""
        for width in np.unique(np.minimum(self.sizes[self.sizes > 0], seed)).tolist():
            yield from self._shared(words.shingles(width, short=False))

    def _shared(self, seeds: Words) -> Iterator[tuple[int, int, np.ndarray]]:
        left = np.searchsorted(self.seeds, seeds.hashes, side="left")
        hits = np.flatnonzero(self.seeds[np.minimum(left, len(self.seeds) - 1)] == seeds.hashes) if len(self.seeds) else left[:0]
        if not len(hits):
            return
        left, right = left[hits], np.searchsorted(self.seeds, seeds.hashes[hits], side="right")
        counts = right - left
        found = np.arange(counts.sum()) + np.repeat(left - np.cumsum(counts) + counts, counts)
        row = np.repeat(np.searchsorted(seeds.first, hits, side="right") - 1, counts)
        place = np.repeat(hits, counts) - seeds.first[row]
        order = np.lexsort((self.item[found], row))
        row, item, pairs = row[order], self.item[found][order], np.stack([place, self.place[found]], axis=1)[order]
        edges = np.flatnonzero((np.diff(row) != 0) | (np.diff(item) != 0)) + 1
        for at, own in zip(np.concatenate([[0], edges]), np.split(pairs, edges), strict=True):
            yield int(row[at]), int(item[at]), own


def find_overlap(
    docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5, seed: int = SEED_WORDS, key: str = "doc_id", text: str = "text",
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Documents that hold at least ``coverage`` of a test item's words, in any order of its passages.

    Returns one row per such document and item: ``doc_id``, ``item_id``,
    ``coverage``, ``n_tiles`` and ``first_word`` (of the first passage in the
    document, from 0). Only passages of ``seed`` words or more count; a shorter
    item is found where all its words stand in a row. Words are runs of
    letters, digits and non-ASCII characters without the case of A-Z, so
    punctuation and layout make no difference. Null and empty texts hold and
    match nothing; repeated documents give rows each, and so do repeated items.
    Other columns are ignored.

    The test items are indexed in blocks of about ``block_bytes`` of text, and
    all documents are compared with each block.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        index = TestItems.index(rows["item_id"].to_pylist(), pa.array(rows["text"].to_pylist(), pa.string()), seed)
        part = _compared(docs.select(F.col(key), F.col(text)), index, coverage, seed)
        part = checkpointed(part) if blocks > 1 else part
        found = part if found is None else found.unionByName(part)
    return found.withColumn("item_id", F.col("item_id").cast(benchmark.schema["item_id"].dataType))


def _compared(docs: DataFrame, index: TestItems, coverage: float, seed: int) -> DataFrame:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            rows = []
            words = hash_words(batch.column(1), ALPHANUMERIC)
            for row, item, pairs in index.shared(words, seed):
                size = int(index.sizes[item])
                width = min(seed, size)
                if len(np.unique(pairs[:, 1])) * width < coverage * size:
                    continue
                tiles = tile(pairs, width)
                covered = sum(x[2] for x in tiles) / size
                if covered >= coverage:
                    rows.append((batch.column(0)[row].as_py(), index.ids[item], covered, len(tiles), min(x[0] for x in tiles)))
            if rows:
                kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
                yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds, strict=True)], ["doc_id", "item_id", "coverage", "n_tiles", "first_word"])

    return map_batches(docs, compare, "doc_id long, item_id string, coverage double, n_tiles long, first_word long")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` that hold ``benchmark`` items."""
    return find_overlap(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
