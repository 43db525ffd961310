"""Packing documents into training sequences of equal length by bin completion."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm.storage import checkpointed, map_batches, with_package
from tunelens.llm.tokens import default_tokenizer, token_ids

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048, key: str = "doc_id", text: str = "text", with_ids: bool = False,
    kept_words: int = 250_000,
) -> DataFrame:
    """Tokenize documents and cut those longer than ``capacity``.

    Every document ends with ``end_id``, so null and empty texts have one
    token. Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's
    ids before it), ``length`` and ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit integers); ``with_ids`` adds those bytes as ``ids``.
    Repeated rows are separate documents. Other columns are ignored.

    ``kept_words`` is how many words' ids a worker remembers, to trade memory
    for speed; the result is the same.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, step = token_ids(tokenizer, kept_words), np.array([end_id], dtype="<u4").tobytes(), 4 * capacity
        for batch in batches:
            rows, texts = [], []
            for doc_id, document in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(document.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    own = ids[at:at + step]
                    rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
                    if with_ids:
                        texts.append(own)
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))]
            if rows:
                yield pa.record_batch(columns + [pa.array(texts, pa.binary())] * with_ids, ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids)

    return map_batches(docs.select(F.col(key), F.col(text)), cut, _PIECE + ", ids binary" * with_ids, tokenizes=True)


class _Stock:
    """How many pieces of each length are left, with the longest one that fits any space."""

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts.copy()
        self.lengths = np.flatnonzero(self.counts)
        self._refit()

    def _refit(self) -> None:
        places = np.searchsorted(self.lengths, np.arange(len(self.counts)), side="right")
        self.fits = np.concatenate([[0], self.lengths])[places]

    def change(self, filling: tuple[int, ...], times: int) -> None:
        emptied = False
        for length in filling:
            self.counts[length] += times
            emptied |= self.counts[length] in (0, times)
        if emptied:
            self.lengths = np.flatnonzero(self.counts)
            self._refit()

    def fillings(self, capacity: int) -> Iterator[tuple[int, ...] | None]:
        """Every undominated filling around the longest piece, one at a time; None where a step finds none.

        The first ones take the longest pieces that fit until two more can
        close the space, those with least waste first. All others follow. A
        filling is dominated, and left out, if its pieces fit into those of
        another one. The stock must be the same whenever the next is taken.
        """
        start = (int(self.lengths[-1]),)
        filling, space = start, capacity - start[0]
        self._take(start, -1)
        while (next_ := self._left(space)) and space - next_ >= 2 * next_:
            filling += (next_,)
            self.counts[next_] -= 1
            space -= next_
        pairs = self._pairs(space, space)
        self._take(filling, 1)
        known = {(*filling, *x) for x in pairs}
        yield from ((*filling, *x) for x in pairs)
        open_ = [(start, capacity - start[0], start[0])]
        while open_:
            filling, space, longest = open_.pop()
            self._take(filling, -1)
            next_ = self._left(min(space, longest))
            pairs = self._pairs(space, longest, whole=True) if longest == filling[-1] else []
            self._take(filling, 1)
            if next_ and space > next_:
                open_ += [(filling, space, next_ - 1), ((*filling, next_), space - next_, next_)]
            yield None
            yield from ((*filling, *x) for x in pairs if (*filling, *x) not in known and (len(x) == 2 or filling == start))

    def _take(self, filling: tuple[int, ...], times: int) -> None:
        for length in filling:
            self.counts[length] += times

    def _pairs(self, space: int, longest: int, whole: bool = False) -> list[tuple[int, ...]]:
        """Undominated ways to fill ``space`` with at most two pieces up to ``longest``, the fullest first.

        With ``whole``, only those that leave no space for another piece.
        """
        left = self.lengths[self.counts[self.lengths] > 0]
        first = left[left <= min(space, longest)]
        if not len(first):
            return [] if whole and len(left) and left[0] <= space else [()]
        place = np.searchsorted(first, space - first, side="right") - 1
        place -= (place >= 0) & (first[place] == first) & (self.counts[first] < 2)
        second = np.where(place >= 0, first[place], 0)
        high, low = np.maximum(first, second), np.minimum(first, second)
        order = np.lexsort((-low, -high))
        high, low = high[order], low[order]
        best = np.concatenate([[True], low[1:] > np.maximum.accumulate(low)[:-1]])
        if whole:
            best &= (space - high - low < left[0]) | (low == 0)
        high, low = high[best], low[best]
        order = np.lexsort((-high, -high - low))
        return [(a, b) if b else (a,) for a, b in zip(high[order].tolist(), low[order].tolist(), strict=True)]

    def _left(self, space: int) -> int:
        length = int(self.fits[space]) if space > 0 else 0
        while length and not self.counts[length]:
            length = int(self.fits[length - 1])
        return length

    def times(self, filling: tuple[int, ...]) -> int:
        return min(int(self.counts[x]) // filling.count(x) for x in set(filling))


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing: the longest piece, then always the longest that still fits."""
    stock, bins = _Stock(counts), []
    while len(stock.lengths):
        filling, space = [], capacity
        while length := stock._left(space):
            filling.append(length)
            stock.counts[length] -= 1
            space -= length
        for length in filling:
            stock.counts[length] += 1
        bins.append((tuple(filling), stock.times(tuple(filling))))
        stock.change(*bins[-1][:1], -bins[-1][1])
    return bins


def complete_bins(counts: np.ndarray, capacity: int, effort: int = 20_000) -> list[tuple[tuple[int, ...], int]]:
    """Fill bins with pieces, ``counts[n]`` of length n, using as few bins as can be found.

    Branch and bound over bins: each step fills bins around the longest piece
    left and repeats that filling as often as pieces allow. The best solution
    so far, at first the best-fit one, bounds the waste that a branch may
    gather. The search ends at the lower bound, after ``effort`` steps, or when
    every undominated filling has been tried.
    Returns fillings with how often each is used.
    """
    total = int(np.dot(counts, np.arange(len(counts))))
    least, best = -(-total // capacity), best_fit(counts, capacity)
    used = sum(n for _, n in best)
    stock, path, waste = _Stock(counts), [], 0
    open_ = [stock.fillings(capacity)] if total else []
    while open_ and used > least and effort:
        effort -= 1
        filling = next(open_[-1], ())
        if filling is None:
            continue
        if not filling:
            open_.pop()
            if path:
                filling, times = path.pop()
                stock.change(filling, times)
                waste -= times * (capacity - sum(filling))
            continue
        times = stock.times(filling)
        lost = times * (capacity - sum(filling))
        if waste + lost > (used - 1) * capacity - total:
            continue
        stock.change(filling, -times)
        path.append((filling, times))
        waste += lost
        if len(stock.lengths):
            open_.append(stock.fillings(capacity))
        else:
            best, used = list(path), sum(n for _, n in path)
            open_.append(iter(()))
    return best


def _place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=capacity + 1)
    next_, at = np.concatenate([[0], np.cumsum(counts)]), 0
    for filling, times in complete_bins(counts, capacity):
        offset = 0
        for length in filling:
            rows = order[next_[length]:next_[length] + times]
            next_[length] += times
            bins[rows], offsets[rows] = np.arange(at, at + times), offset
            offset += length
        at += times
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = 2048, shard_rows: int = 50_000) -> DataFrame:
    """Give each piece a sequence and its place there: adds ``sequence_id`` and ``offset``.

    Pieces are dealt by hash into shards of about ``shard_rows``, each packed by
    one task; a shard's last sequences are the only ones that sharding leaves
    less full. ``pieces`` is read twice and must not change between reads.
    """
    shards = max(1, round(pieces.count() / shard_rows))
    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)).alias("shard")

    def pack(table: pa.Table) -> pa.Table:
        bins, offsets = _place(table["length"].to_numpy(), capacity)
        shard = table["shard"].to_numpy()
        return table.drop_columns("shard").append_column("sequence_id", pa.array(shard << 32 | bins)).append_column("offset", pa.array(offsets))

    return with_package(pieces).select("*", shard).groupBy("shard").applyInArrow(pack, f"{_PIECE}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, key: str = "doc_id", text: str = "text", kept_words: int = 250_000,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    See ``token_pieces`` for how documents are cut and ``pack_pieces`` for the
    columns. No token is dropped. An empty table gives no rows.
    """
    return pack_pieces(checkpointed(token_pieces(docs, tokenizer, capacity=capacity, key=key, text=text, kept_words=kept_words)), capacity)


def packed_sequences(docs: DataFrame, placed: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """The sequences themselves: ``sequence_id`` and ``ids`` (little-endian unsigned 32-bit bytes)."""
    pieces = token_pieces(docs, tokenizer, capacity=capacity, with_ids=True).select("doc_id", "piece", "ids")
    joined = pieces.join(placed.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    whole = F.aggregate(parts, F.lit(b"").cast("binary"), lambda ids, x: F.concat(ids, x["ids"]))
    return joined.groupBy("sequence_id").agg(whole.alias("ids"))


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all ``documents`` into sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer or default_tokenizer())
