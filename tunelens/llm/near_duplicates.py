"""Near duplicates: documents whose sets of word shingles are almost the same.

Each set has a SetSketch: registers of exponentially spaced, truncated minima.
Bands of equal registers name documents that may be alike, a likelihood over
all registers of two documents tells which of them can reach the wanted
similarity, and the full sets decide.

No step makes pairs of all documents that share a band. A band links its
documents to one of them. The groups that these links connect are small
multiples of real groups of copies; each is compared within tasks of bounded
size, which give back only the links that connect it.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm.components import connected_components
from tunelens.llm.storage import checkpointed, map_batches, ready_to_join
from tunelens.llm.words import SPACED, Words, hash_words, mix, sliced

REGISTERS = 320
#: Ratio of neighbouring register values and rate of the exponential distribution.
BASE, RATE = 1.001, 20.0
_RNG = np.random.default_rng(13)
_FLIP = _RNG.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)
_TURN = _RNG.integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def set_sketch(elements: np.ndarray) -> np.ndarray:
    """The registers of a set of 64-bit hashes; those of a union are the larger ones of its parts."""
    short, least = (elements >> np.uint64(32)).astype(np.uint32)[:, None], np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 128):
        drawn = short[at:at + 128] ^ _FLIP
        drawn *= _TURN
        np.minimum(least, drawn.min(axis=0), out=least)
    spread = -np.log1p(-(least + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(spread) / math.log(BASE)), 0, 65535).astype(np.uint16)


def _step(x: np.ndarray) -> np.ndarray:
    """Probability that one register exceeds another whose set lacks a share ``x`` of the union's weight."""
    return -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / math.log(BASE)


def may_reach(similarity: float, own: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, doubt: float = 14.0) -> np.ndarray:
    """Which of the other sets may be ``similarity`` alike, by the joint likelihood of both sketches.

    A set is ruled out only if the best estimate is below ``similarity`` and
    ``exp(doubt)`` times as likely.
    """
    higher, equal = (own > others).sum(axis=1), (own == others).sum(axis=1)
    lower = len(own) - higher - equal
    left, right = size / (size + sizes), sizes / (size + sizes)

    def likelihood(alike: np.ndarray | float) -> np.ndarray:
        up, down = _step(left - right * alike), _step(right - left * alike)
        return higher * np.log(up) + lower * np.log(down) + equal * np.log(np.maximum(1 - up - down, 1e-12))

    estimate = np.minimum(equal / len(own), np.minimum(size, sizes) / np.maximum(size, sizes))
    return (estimate >= similarity) | (likelihood(estimate) - likelihood(similarity) <= doubt)


def band_rows(similarity: float, missed: float = 1e-5) -> int:
    """The most registers a band can have if sets of ``similarity`` are to share none with a chance below ``missed``."""
    fits = [r for r in range(1, 33) if (1 - similarity ** r) ** (REGISTERS // r) <= missed]
    return max(fits, default=1)


def shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """Each document's distinct shingles, in ascending order."""
    shingles = words.shingles(width)
    for row in range(len(shingles.first) - 1):
        yield np.unique(shingles.of(row))


def _sketched(docs: DataFrame, width: int, rows: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the set, and a hash of each band of registers."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = REGISTERS // rows
        factors = mix(np.arange(1, rows + 1, dtype=np.uint64))
        for batch in sliced(batches):
            sizes, digests, keys = [], [], []
            for elements in shingle_sets(hash_words(batch.column(1), SPACED), width):
                sizes.append(len(elements))
                digests.append(hashlib.blake2b(elements.tobytes(), digest_size=16).digest())
                if len(elements):
                    parts = set_sketch(elements)[:bands * rows].reshape(bands, rows).astype(np.uint64)
                    keys.append(mix((mix(parts + np.uint64(1)) * factors).sum(axis=1) + np.arange(bands, dtype=np.uint64)).view(np.int64))
                else:
                    keys.append(np.zeros(0, np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in keys])]).astype(np.int32)
            yield pa.record_batch([
                batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                pa.ListArray.from_arrays(offsets, np.concatenate(keys) if keys else np.zeros(0, np.int64)),
            ], ["doc_id", "n_shingles", "digest", "bands"])

    return map_batches(docs, sketch, "doc_id long, n_shingles long, digest binary, bands array<long>")


class _Groups:
    """Union-find over the rows of one task."""

    def __init__(self, count: int) -> None:
        self.parent = list(range(count))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def join(self, a: int, b: int) -> None:
        self.parent[self.root(a)] = self.root(b)


def confirmed_links(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all sets that are ``percent`` alike, directly or through others.

    Sets of different ``sides`` are compared; if all are on one side, all are.
    Likely pairs come first, and pairs that are connected already are passed over.
    """
    sketches, sizes = np.stack([set_sketch(x) for x in sets]), np.array([len(x) for x in sets])
    one_side = (sides == sides[0]).all()
    found = []
    for row in range(len(sets) - 1):
        other = np.arange(row + 1, len(sets))
        least, most = np.minimum(sizes[row], sizes[other]), np.maximum(sizes[row], sizes[other])
        other = other[(100 * least >= percent * most) & (one_side | (sides[other] != sides[row]))]
        if len(other):
            other = other[may_reach(percent / 100, sketches[row], sizes[row], sketches[other], sizes[other])]
            equal = (sketches[row] == sketches[other]).sum(axis=1)
            found.append(np.stack([np.full(len(other), row), other, equal], axis=1))
    groups = _Groups(len(sets))
    pairs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    for a, b in pairs[np.argsort(-pairs[:, 2], kind="stable"), :2].tolist():
        if groups.root(a) != groups.root(b):
            shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                groups.join(a, b)
                yield a, b


def _resolved(members: DataFrame, percent: int, block_shingles: int, block_docs: int) -> DataFrame:
    """Confirmed links (a, b) within each loose group.

    ``members`` has ``doc_id``, ``group`` and ``shingles`` (a set's bytes).
    A group beyond the block size is dealt into blocks, and each pair of
    blocks meets in one task; small groups share tasks, whose number grows
    with the input.
    """
    sizes = checkpointed(members.groupBy("group").agg(
        F.greatest(F.sum("n_shingles") / block_shingles, F.count("*") / block_docs).alias("load"),
    ).withColumn("blocks", F.ceil("load")))
    shared_tasks = max(512, 4 * math.ceil(sizes.agg(F.sum("load")).first()[0] or 0))
    dealt = members.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    meeting = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(
        F.least(x, F.col("block")).alias("low"), F.greatest(x, F.col("block")).alias("high"),
    )))
    tasks = dealt.withColumn("meeting", meeting).withColumn(
        "task", F.when(F.col("blocks") > 1, F.xxhash64("group", "meeting")).otherwise(F.pmod(F.xxhash64("group"), F.lit(shared_tasks))),
    )

    def resolve(table: pa.Table) -> pa.Table:
        group, ids, sides = (table[x].to_numpy() for x in ("group", "doc_id", "block"))
        sets = [np.frombuffer(x.as_py(), dtype=np.uint64) for x in table["shingles"]]
        order, links = np.argsort(group, kind="stable"), []
        for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            links += [(ids[rows[a]], ids[rows[b]]) for a, b in confirmed_links([sets[x] for x in rows], sides[rows], percent)]
        return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})

    return tasks.select("task", "group", "doc_id", "block", "shingles").groupBy("task").applyInArrow(resolve, "a long, b long")


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text",
    block_shingles: int = 4_000_000, block_docs: int = 2000,
) -> DataFrame:
    """One row per document with the group of near duplicates it belongs to.

    Documents are linked if their sets of ``width``-word shingles share at
    least ``percent`` of their union. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id that can be reached over links) and
    ``kept`` (whether that is the document itself).

    Words are runs of anything but ASCII white space, without the case of A-Z.
    A document with fewer words than ``width`` has one shingle, its whole
    sequence. Null and empty texts are linked with nothing. Rows that share an
    id count as one document. Rows without an id are left alone: they are their
    own group, and are kept. Other columns are ignored.

    ``block_shingles`` and ``block_docs`` bound what one task compares; they do
    not change the result.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketched = checkpointed(_sketched(docs, width, band_rows(percent / 100)))
    filled = sketched.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    first = checkpointed(filled.groupBy("digest").agg(F.min("doc_id").alias("first")))
    classes = checkpointed(filled.select("doc_id", "digest").join(first, "digest").select("doc_id", "first"))
    bands = (
        filled.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
        .select("doc_id", F.explode("bands").alias("band"))
    )
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).filter("least < most")
    loose = connected_components(bands.join(checkpointed(shared), "band").select(F.col("doc_id").alias("a"), F.col("least").alias("b")))
    groups = loose.union(loose.select("component", "component").distinct()).toDF("doc_id", "group")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 2):
            found = list(shingle_sets(hash_words(batch.column(2), SPACED), width))
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array([len(x) for x in found], pa.int64()), pa.array([x.tobytes() for x in found], pa.binary())],
                ["doc_id", "group", "n_shingles", "shingles"],
            )

    members = map_batches(
        docs.join(ready_to_join(groups), "doc_id").select("doc_id", "group", "text"), sets, "doc_id long, group long, n_shingles long, shingles binary",
    )
    links = _resolved(checkpointed(members), percent, block_shingles, block_docs)
    found = connected_components(links).select(F.col("node").alias("first"), "component")
    component = classes.join(found, "first", "left").select("doc_id", F.coalesce("component", "first").alias("component_id")).distinct()
    return (
        sketched.select("doc_id", "n_shingles").join(component, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of ``documents`` that share 85% of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), width=3, percent=85)
