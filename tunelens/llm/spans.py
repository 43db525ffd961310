"""Text spans that scanners report, and the bounded samples their models learn from."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.llm.storage import map_batches
from tunelens.llm.words import sliced


class Span(NamedTuple):
    """A find of some kind in characters ``start`` to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def listed(spans: Sequence[Span], kinds: Sequence[str]) -> str:
    """``kind:start:end`` of each span, by start and then by order of ``kinds``, joined by commas."""
    return ",".join(f"{x.kind}:{x.start}:{x.end}" for x in sorted(spans, key=lambda x: (x.start, kinds.index(x.kind))))


class Cover:
    """The characters that some spans cover, for looking up overlaps."""

    def __init__(self, spans: Sequence[Span]) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []
        for x in sorted(spans, key=lambda x: x.start):
            if self.ends and x.start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], x.end)
            else:
                self.starts.append(x.start)
                self.ends.append(x.end)

    def overlaps(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start


def sampled(docs: DataFrame, key: str, text: str, rows: int) -> DataFrame:
    """``doc_id`` and ``text`` of at most about ``rows`` documents, chosen by a hash of their ids; the same ones each time."""
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).distinct()
    return docs.join(F.broadcast(chosen), "doc_id", "left_semi")


def scan_spans(
    docs: DataFrame, key: str, text: str, kinds: Sequence[str], base: Callable[[str], list[Span]],
    added: Callable[[list[str], list[list[Span]]], list[list[Span]]], base_kinds: Sequence[str],
) -> DataFrame:
    """One row per document with its counts of ``base`` finds and all finds.

    ``base`` scans one text. ``added`` gets the texts of a batch with their
    base finds and gives further ones.
    """
    counts = [f"n_{kind}" for kind in base_kinds]
    names = ["doc_id", *counts, "base_sha256", "spans"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, most=1 << 20):
            texts = [x or "" for x in batch.column(1).to_pylist()]
            found = [base(x) for x in texts]
            more = added(texts, found)
            columns = [batch.column(0).cast(pa.int64())]
            columns += [pa.array([sum(x.kind == kind for x in own) for own in found], pa.int64()) for kind in base_kinds]
            columns.append(pa.array([hashlib.sha256(listed(x, kinds).encode()).hexdigest() for x in found], pa.string()))
            columns.append(pa.array([listed([*x, *y], kinds) for x, y in zip(found, more, strict=True)], pa.string()))
            yield pa.record_batch(columns, names)

    schema = ", ".join(["doc_id long", *(f"{x} long" for x in counts), "base_sha256 string", "spans string"])
    return map_batches(docs.select(F.col(key), F.col(text)), scan, schema)
