"""Passages that occur more than once in a corpus, found by suffix trees over words.

One tree over all suffixes would not fit anywhere, so suffixes are split by
prefixes. Every window of ``width`` words is filed under one short prefix
that it contains, the one with the smallest hash. Neighbouring windows mostly
agree on it, so a document sends a few short stretches of words, not every
suffix. A prefix that too many stretches share is lengthened to the whole
window. Groups of prefixes then fit into one task's memory, where the nodes of
their subtrees at a depth of ``width`` words name the repeats.

Equal stretches are put together before any tree is built: copies of a text
cost one row for each stretch, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm.storage import map_batches, ready_to_join, stored, with_row_keys
from tunelens.llm.words import WRITTEN, Words, hash_words, mix, sliced, text_bytes

#: Words in the prefixes that suffixes are first split by.
PREFIX = 5


def _hash_ahead(hashes: np.ndarray, count: int) -> np.ndarray:
    """A hash of the ``count`` values from each place on; the last places lack some."""
    total = np.zeros(len(hashes), dtype=np.uint64)
    for place in range(min(count, len(hashes))):
        total[:len(hashes) - place] += mix(hashes[place:] + np.uint64(place + 1))
    return mix(total)


def _first_least(values: np.ndarray, count: int) -> np.ndarray:
    """The first place of the smallest of the ``count`` values from each place on."""
    best, size = np.arange(len(values)), 1
    while size < count:
        step = min(size, count - size)
        right = best[np.minimum(np.arange(len(best)) + step, len(best) - 1)]
        best, size = np.where(values[right] < values[best], right, best), size + step
    return best


class _Stretches:
    """The windows of a batch of texts, split where the prefix that they are filed under changes."""

    def __init__(self, words: Words, width: int) -> None:
        prefix = min(PREFIX, width)
        self.prefixes, self.width, self.step = _hash_ahead(words.hashes, prefix), width, prefix
        room = np.repeat(words.first[1:], words.counts) - np.arange(len(words.hashes))
        whole = room >= width
        lead = _first_least(self.prefixes, width - prefix + 1)
        fresh = whole.copy()
        fresh[1:] &= ~whole[:-1] | (lead[1:] != lead[:-1])
        self.begin = np.flatnonzero(fresh)
        self.windows = np.diff(np.append(np.cumsum(whole)[self.begin], whole.sum() + 1))
        self.row = np.searchsorted(words.first, self.begin, side="right") - 1
        self.start = self.begin - words.first[self.row]
        self.prefix = self.prefixes[lead[self.begin]]
        self.digest = mix(self.window(self.begin) + mix(self.window(self.begin + self.windows - 1) + self.windows.astype(np.uint64)))

    def window(self, at: np.ndarray) -> np.ndarray:
        """A hash of all words of the windows that start at these places."""
        total = np.zeros(len(at), dtype=np.uint64)
        for number, place in enumerate([*range(0, self.width - self.step, self.step), self.width - self.step]):
            total += mix(self.prefixes[at + place] + np.uint64(number + 1))
        return mix(total)


def repeated_windows(words: np.ndarray, row: np.ndarray, start: np.ndarray, size: np.ndarray, width: int) -> np.ndarray:
    """Which windows in a group of stretches are not the first with their words: indexes into ``words``.

    The stretches' ``words`` lie one after another; each has ``size`` of them
    and began at word ``start`` of document ``row``. Nodes of the suffix tree are
    numbered level by level: two suffixes are below one node at depth 2d if
    they, and their rests after d words, are at depth d.
    """
    node, depth = np.unique(words, return_inverse=True)[1], 1
    while depth < width:
        step = min(depth, width - depth)
        rest = np.append(node[step:], np.zeros(step, dtype=node.dtype))
        node, depth = np.unique(node * np.int64(len(node) + 1) + rest, return_inverse=True)[1], depth + step
    stretch = np.repeat(np.arange(len(size)), size)
    begin = np.cumsum(size) - size
    at = np.flatnonzero(np.arange(len(words)) - begin[stretch] <= (size - width)[stretch])
    stretch = stretch[at]
    order = np.lexsort((start[stretch] + at - begin[stretch], row[stretch], node[at]))
    leaves = node[at][order]
    return np.sort(at[order[1:][leaves[1:] == leaves[:-1]]])


def _found(docs: DataFrame, width: int) -> DataFrame:
    """Every stretch of every document: its prefix, a digest of its words, and its place."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = _Stretches(hash_words(batch.column(1), WRITTEN), width)
            yield pa.record_batch([
                batch.column(0).take(pa.array(found.row)), pa.array(found.start.astype(np.int32)), pa.array(found.windows.astype(np.int32)),
                pa.array(found.prefix.view(np.int64)), pa.array(found.digest.view(np.int64)),
            ], ["row_key", "start", "windows", "prefix", "digest"])

    return map_batches(docs, split, "row_key long, start int, windows int, prefix long, digest long")


def _words_at(docs: DataFrame, places: DataFrame, width: int) -> DataFrame:
    """The words of the stretches listed in ``places`` by ``row_key``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            words = hash_words(batch.column(1), WRITTEN)
            found = _Stretches(words, width)
            row, start = _listed(batch.column(2))
            which = np.searchsorted(found.begin, words.first[row] + start)
            texts = [words.hashes[a:a + n + width - 1].tobytes() for a, n in zip(found.begin[which], found.windows[which])]
            yield pa.record_batch(
                [batch.column(0).take(pa.array(row)), pa.array(start), pa.array(found.prefix[which].view(np.int64)), pa.array(texts, pa.binary())],
                ["row_key", "start", "prefix", "words"],
            )

    return map_batches(_joined(docs, places), read, "row_key long, start int, prefix long, words binary")


def _windows_at(docs: DataFrame, places: DataFrame, width: int) -> DataFrame:
    """A hash of each window of the stretches listed in ``places`` by ``row_key``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            words = hash_words(batch.column(1), WRITTEN)
            found = _Stretches(words, width)
            row, start = _listed(batch.column(2))
            which = np.searchsorted(found.begin, words.first[row] + start)
            windows = found.windows[which]
            at = np.repeat(found.begin[which] - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
            row = np.repeat(row, windows)
            yield pa.record_batch(
                [batch.column(0).take(pa.array(row)), pa.array((at - words.first[row]).astype(np.int32)), pa.array(found.window(at).view(np.int64))],
                ["row_key", "start", "window"],
            )

    return map_batches(_joined(docs, places), read, "row_key long, start int, window long")


def _listed(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()


def _joined(docs: DataFrame, places: DataFrame) -> DataFrame:
    return docs.join(places.groupBy("row_key").agg(F.collect_list("start").alias("starts")), "row_key").select("row_key", "text", "starts", "doc_id")


def repeated_passages(docs: DataFrame, width: int = 20, crowded: int = 1000, stretches_per_task: int = 100_000) -> DataFrame:
    """The parts of each text that occurred before: ``row_key, start, stop`` in words, ``stop`` exclusive.

    ``docs`` has ``doc_id``, ``text`` and ``row_key``, which no two rows share. A part is
    reported if it is covered by windows of ``width`` words that also start
    earlier: in a row with a smaller key, or further ahead in the same text.
    Parts may overlap. Texts with fewer words, null ones too, have none. Words
    are runs of anything but ASCII white space, told apart by 64-bit hashes.

    ``crowded``: a prefix shared by more than so many different stretches is
    lengthened to whole windows. ``stretches_per_task`` bounds a task's trees.
    Neither changes the result.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    place = F.struct("row_key", "start")
    found = _found(docs.select("row_key", "text"), width)
    again = found.groupBy("prefix").count().filter("count > 1").select("prefix")
    found = stored(found.join(ready_to_join(again, 100_000), "prefix"))
    kinds = stored(found.groupBy("prefix", "digest").agg(F.min(place).alias("first"), F.count("*").alias("copies")))
    copied = (
        found.join(kinds.filter("copies > 1"), ["prefix", "digest"])
        .filter(place != F.col("first")).select("row_key", "start", "windows")
    )
    shared = kinds.groupBy("prefix").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    wanted = stored(kinds.join(shared, "prefix").select("first.*", "kinds"))

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [x for x in batches if x.num_rows]
        if not batches:
            return
        group = pa.Table.from_batches(batches)
        data, offsets = text_bytes(pa.concat_arrays(group["words"].chunks))
        row, start, size = group["row_key"].to_numpy(), group["start"].to_numpy(), np.diff(offsets) // 8
        again = repeated_windows(np.frombuffer(data.tobytes(), np.uint64), row, start, size, width)
        stretch = np.searchsorted(np.cumsum(size), again, side="right")
        yield pa.record_batch([
            pa.array(row[stretch]), pa.array((start[stretch] + again - (np.cumsum(size) - size)[stretch]).astype(np.int32)), pa.array(np.ones(len(again), np.int32)),
        ], ["row_key", "start", "windows"])

    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, -(-wanted.count() // stretches_per_task))
    trees = _words_at(docs, wanted.filter(F.col("kinds") <= crowded), width).repartition(tasks, "prefix")
    in_trees = map_batches(trees, climb, "row_key long, start int, windows int")
    long_prefixes = stored(_windows_at(docs, wanted.filter(F.col("kinds") > crowded), width))
    # Stored, since only joins of shuffled tables as they are split a frequent window's rows.
    least = stored(long_prefixes.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("copies")).filter("copies > 1"))
    alone = long_prefixes.join(least, "window").filter(place != F.col("first")).select("row_key", "start", F.lit(1).alias("windows"))
    return (
        copied.unionByName(in_trees).unionByName(alone)
        .select("row_key", "start", (F.col("start") + F.col("windows") + (width - 1)).alias("stop"))
    )


def without_repeats(docs: DataFrame, width: int = 20) -> DataFrame:
    """Every document without the words that passages of ``width`` words or more repeat from earlier ones.

    Returns ``doc_id``, ``text`` (the words that stay, joined by one space),
    ``n_words`` (before) and ``n_removed``. Repeats are judged on the texts as
    they came, not on what is left of them. A null text is an empty one. Rows with the same id
    are documents of their own; of these, and of those without an id, which
    come last, the order is not fixed. Other columns are ignored.
    """
    rows = with_row_keys(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    parts = (
        repeated_passages(rows, width).groupBy("row_key")
        .agg(F.collect_list(F.struct("start", "stop")).alias("parts"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts, counts, removed = [], [], []
            for text, parts in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                if parts.is_valid:
                    start, stop = (parts.values.field(x).to_numpy() for x in ("start", "stop"))
                    steps = np.bincount(start, minlength=len(words) + 1) - np.bincount(stop, minlength=len(words) + 1)
                    words = [words[n] for n in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                                  ["doc_id", "text", "n_words", "n_removed"])

    # Filtered as inner joins are, so that this join reads the shuffled texts that the search has read.
    marked = rows.filter("row_key IS NOT NULL").join(parts, "row_key", "left").select("doc_id", "text", "parts")
    return map_batches(marked, cut, "doc_id long, text string, n_words long, n_removed long")


def document_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every text in ``documents`` once passages of 20 words seen before are removed."""
    kept = without_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
