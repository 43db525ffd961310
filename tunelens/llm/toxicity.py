"""Toxicity scores from a convolutional text classifier that learns from every labelled text.

Words and their first letters have hashed embeddings. Filters of several
widths run over them, and the strongest response of each filter in a text
decides. The score is calibrated for each language, recognised from the text.

Training is spread over the cluster. In each pass, every task improves its own
copy of the weights on its share of the texts, and the changes are averaged.
Word counts and thresholds come from sums over all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tunelens.llm.storage import map_batches, ready_to_join
from tunelens.llm.words import ALPHANUMERIC, hash_words, sliced, text_bytes

BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 16, 8, 8, (1, 2, 3)
_HEAD = 6
_PAD = max(WIDTHS) - 1
#: Texts with at least this score count as toxic.
DECISION = 0.7
#: Labelled texts, at most about, from which one task learns before the tasks' changes are averaged.
SHARE = 5000
#: Logits are told apart to this part of 1 when thresholds are set.
_STEPS = 1000
_BLOCK = 1 << 15


def padded_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two hash buckets for each word, with empty places after each text, and where each text starts.

    Bucket 0 is the empty place.
    """
    words = hash_words(column, ALPHANUMERIC, _HEAD)
    rows = np.repeat(np.arange(len(column)), words.counts)
    codes = np.zeros((len(words.hashes) + _PAD * len(column), 2), dtype=np.int32)
    places = np.arange(len(rows)) + _PAD * rows
    for side, hashes in enumerate((words.hashes, words.heads)):
        codes[places, side] = 1 + (hashes + np.uint64(side)) % np.uint64(BUCKETS - 1)
    return codes, words.first[:-1] + _PAD * np.arange(len(column))


@dataclass
class ToxicityModel:
    """Embeddings, filters and output weights, with a threshold for each language."""

    embeddings: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    languages: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fresh(cls, languages: int) -> ToxicityModel:
        rng = np.random.default_rng(11)
        embeddings = rng.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
        embeddings[0] = 0
        return cls(
            embeddings, rng.normal(0, 0.4, (sum(WIDTHS), SIZE, FILTERS)).astype(np.float32),
            np.zeros(len(WIDTHS) * FILTERS, np.float32), np.append(rng.normal(0, 0.4, len(WIDTHS) * FILTERS), -1).astype(np.float32),
            np.zeros((BUCKETS, languages), np.float32), np.zeros(languages, np.float32),
        )

    def start_from(self, evidence: np.ndarray) -> None:
        """Begin with each bucket's own evidence as one part of its embedding, which the filters pass on."""
        self.embeddings *= 0.1
        self.embeddings[:, 0] = evidence
        self.embeddings[evidence == 0] = 0
        self.filters[:, 0] = np.abs(self.filters[:, 0]) + 0.5
        self.output[:-1] = np.abs(self.output[:-1])

    def responses(self, inner: np.ndarray) -> np.ndarray:
        """Every filter's response at every place, from the places' products with each filter row."""
        out, row = [], 0
        for width in WIDTHS:
            total = inner[:, row].copy()
            for step in range(1, width):
                total[:-step] += inner[step:, row + step]
            out.append(total)
            row += width
        return np.concatenate(out, axis=1)

    def table(self) -> np.ndarray:
        """Each bucket's products with all filter rows, so that scoring is look-ups and sums."""
        return np.einsum("bs,wsf->bwf", self.embeddings, self.filters)

    def logits(self, codes: np.ndarray, starts: np.ndarray, table: np.ndarray) -> np.ndarray:
        pooled = np.maximum.reduceat(self.responses(table[codes[:, 0]] + table[codes[:, 1]]), starts, axis=0)
        return np.maximum(pooled + self.bias, 0) @ self.output[:-1] + self.output[-1]

    def language(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The most likely language of each text, by its words."""
        return np.add.reduceat(self.languages[codes[:, 0]], starts, axis=0).argmax(axis=1)

    def scores(self, column: pa.Array, table: np.ndarray | None = None, places: int = 1 << 15) -> np.ndarray:
        """Scores from 0 to 1; texts above their language's threshold have at least ``DECISION``."""
        table = self.table() if table is None else table
        out = []
        for own, begin in _pieces(*padded_words(column), places):
            margin = self.logits(own, begin, table) - self.thresholds[self.language(own, begin)]
            out.append(1 / (1 + np.exp(-np.clip(margin + np.log(DECISION / (1 - DECISION)), -30, 30))))
        return np.concatenate(out).astype(np.float64) if out else np.zeros(0)

    def weights(self) -> list[np.ndarray]:
        """What training changes."""
        return [self.embeddings, self.filters, self.bias, self.output]


def _pieces(codes: np.ndarray, starts: np.ndarray, places: int = 1 << 15) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Consecutive texts with at most ``places`` places together, or one text."""
    ends, row = np.append(starts[1:], len(codes)), 0
    while row < len(starts):
        last = max(row + 1, int(np.searchsorted(ends, starts[row] + places, side="right")))
        yield codes[starts[row]:ends[last - 1]], starts[row:last] - starts[row]
        row = last


def _batches(lengths: np.ndarray, order: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """Consecutive parts of ``order`` with about ``most`` places each."""
    yield from np.split(order, np.flatnonzero(np.diff(np.cumsum(lengths[order]) // most)) + 1)


def _gather(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = lengths[rows]
    begin = np.cumsum(sizes) - sizes
    return codes[np.arange(sizes.sum()) + np.repeat(starts[rows] - begin, sizes)], begin


def _evidence(hits: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How surely each bucket occurs in more toxic than other texts, or fewer: a z-score over 5, 0 for rare buckets.

    Bucket 0, which every text has, counts the texts.
    """
    odds = np.log((hits + 0.5) / (hits[0] + 1)) - np.log((others + 0.5) / (others[0] + 1))
    score = np.clip(odds / np.sqrt(1 / (hits + 0.5) + 1 / (others + 0.5)) / 5, -1, 2)
    score[(hits + others < 3) | (np.arange(BUCKETS) == 0)] = 0
    return score


_ENCODED = "toxic long, lang string, aside boolean, codes binary"


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as the buckets of its words, two bytes each."""
    for batch in sliced(batches, 3):
        codes, starts = padded_words(batch.column(3))
        ends = np.append(starts, len(codes)).astype(np.int32) * 4
        packed = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(codes.astype(np.uint16))])
        yield pa.record_batch([*batch.columns[:3], packed], ["toxic", "lang", "aside", "codes"])


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Batches of encoded texts with their labels, buckets, and where each text starts."""
    for batch in sliced(batches, 3):
        data, offsets = text_bytes(batch.column(3))
        toxic = batch.column(0).to_numpy(zero_copy_only=False)
        yield batch, toxic, data.view(np.uint16).reshape(-1, 2).astype(np.int32), np.asarray(offsets[:-1], dtype=np.int64) // 4


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words in each bucket by language, and texts with each bucket by label, of texts that are learned from."""
    words: dict[str, np.ndarray] = {}
    texts = np.zeros((2, BUCKETS), dtype=np.int64)
    for batch, toxic, codes, starts in _decoded(batches):
        lengths = np.diff(np.append(starts, len(codes)))
        names, numbers = np.unique(np.array(batch.column(1).to_pylist(), dtype=str), return_inverse=True)
        for number, name in enumerate(names):
            found = np.bincount(codes[np.repeat(numbers == number, lengths), 0], minlength=BUCKETS)
            words[str(name)] = words.get(str(name), 0) + found
        learn = ~batch.column(2).to_numpy(zero_copy_only=False)
        rows = np.repeat(np.arange(len(starts)), lengths)
        seen = np.unique(np.concatenate([rows * BUCKETS + codes[:, side] for side in range(2)]))
        seen = seen[learn[seen // BUCKETS]]
        for label in (0, 1):
            texts[label] += np.bincount(seen[toxic[seen // BUCKETS] == label] % BUCKETS, minlength=BUCKETS)
    for label, name, counts in [*((None, name, counts) for name, counts in words.items()), (0, None, texts[0]), (1, None, texts[1])]:
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            [pa.array([label] * len(buckets), pa.int64()), pa.array([name] * len(buckets), pa.string()), pa.array(buckets, pa.int32()), pa.array(counts[buckets], pa.int64())],
            ["toxic", "lang", "bucket", "n"],
        )


def _begin(encoded: DataFrame) -> tuple[ToxicityModel, list[str], float]:
    """A model that knows how often words occur in all texts; with the languages and the share of toxic texts."""
    counts = map_batches(encoded, _count, "toxic long, lang string, bucket int, n long").groupBy("toxic", "lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    toxic, bucket, n = (counts[name].to_numpy() for name in ("toxic", "bucket", "n"))
    names, numbers = np.unique(np.array([x or "" for x in counts["lang"].to_pylist()], dtype=str), return_inverse=True)
    model = ToxicityModel.fresh(max(1, len(names)))
    tallies, texts = np.ones((BUCKETS, max(1, len(names)))), np.zeros((2, BUCKETS))
    spoken = np.isnan(toxic.astype(float))
    tallies[bucket[spoken], numbers[spoken]] += n[spoken]
    for label in (0, 1):
        texts[label, bucket[toxic == label]] = n[toxic == label]
    model.languages = np.log(tallies / tallies.sum(axis=0)).astype(np.float32)
    model.languages[0] = 0
    model.start_from(_evidence(texts[1], texts[0]))
    return model, [str(x) for x in names], texts[1, 0] / max(1, texts[:, 0].sum())


def _improve(encoded: DataFrame, model: ToxicityModel, share: float, turn: int, rate: float = 0.003, dropped: float = 0.3) -> None:
    """One pass over all texts that are learned from.

    Words in fewer than three texts teach nothing, and a share of all words is
    hidden in each pass, so that single texts are not learned by heart. Each
    weight changes by the mean over those tasks that changed it.
    """
    share = float(np.clip(share, 0.02, 0.98))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = replace(model, embeddings=model.embeddings.copy(), filters=model.filters.copy(), bias=model.bias.copy(), output=model.output.copy())
        known = np.any(own.embeddings != 0, axis=1)
        moments = [(np.zeros_like(x), np.zeros_like(x)) for x in own.weights()]
        rng, step, texts = np.random.default_rng(turn), 0, 0
        for _, toxic, codes, starts in _decoded(batches):
            lengths = np.diff(np.append(starts, len(codes)))
            texts += len(starts)
            for rows in _batches(lengths, rng.permutation(len(starts)), 1 << 14):
                if not len(rows):
                    continue
                step += 1
                words, begin = _gather(codes, starts, lengths, rows)
                words[rng.random(len(words)) < dropped] = 0
                slopes = _slopes(own, words, begin, toxic[rows], np.where(toxic[rows] == 1, 0.5 / share, 0.5 / (1 - share)))
                for weight, slope, (mean, square) in zip(own.weights(), slopes, moments, strict=True):
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope * slope - square)
                    weight -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
                own.embeddings[~known] = 0
        if texts:
            change = np.concatenate([(new - old).ravel() for new, old in zip(own.weights(), model.weights(), strict=True)]).astype(np.float32)
            blocks = [change[x:x + _BLOCK].tobytes() for x in range(0, len(change), _BLOCK)]
            yield pa.record_batch([pa.array(range(len(blocks)), pa.int32()), pa.array([texts] * len(blocks), pa.int64()), pa.array(blocks, pa.binary())], ["block", "texts", "change"])

    def average(changes: pa.Table) -> pa.Table:
        total = among = 0
        for texts, change in zip(changes["texts"].to_pylist(), changes["change"], strict=True):
            values = np.frombuffer(change.as_buffer(), np.float32).astype(np.float64)
            total, among = total + texts * values, among + texts * (values != 0)
        mean = (total / np.maximum(among, 1)).astype(np.float32)
        return pa.table({"block": changes["block"].slice(0, 1), "change": pa.array([mean.tobytes()], pa.binary())})

    changes = map_batches(encoded.where("NOT aside"), learn, "block int, texts long, change binary").groupBy("block").applyInArrow(average, "block int, change binary")
    found = changes.toArrow().sort_by("block")
    if len(found):
        change, place = np.frombuffer(b"".join(found["change"].to_pylist()), np.float32), 0
        for weight in model.weights():
            weight += change[place:place + weight.size].reshape(weight.shape)
            place += weight.size


def _slopes(model: ToxicityModel, codes: np.ndarray, begin: np.ndarray, toxic: np.ndarray, importance: np.ndarray) -> list[np.ndarray]:
    """Gradients of the weighted log loss; only each filter's strongest place passes them on."""
    values = model.embeddings[codes[:, 0]] + model.embeddings[codes[:, 1]]
    found = model.responses(np.einsum("ps,wsf->pwf", values, model.filters, optimize=True))
    ends = np.append(begin[1:], len(codes))
    place = np.stack([a + found[a:b].argmax(axis=0) for a, b in zip(begin, ends, strict=True)])
    pooled = np.take_along_axis(found, place, axis=0) + model.bias
    hidden = np.maximum(pooled, 0)
    error = (1 / (1 + np.exp(-np.clip(hidden @ model.output[:-1] + model.output[-1], -30, 30))) - toxic) * importance / len(toxic)
    back = error[:, None] * model.output[:-1] * (pooled > 0)
    embeddings, filters, row = np.zeros_like(model.embeddings), np.zeros_like(model.filters), 0
    for number, width in enumerate(WIDTHS):
        for step in range(width):
            for k in range(FILTERS):
                column = number * FILTERS + k
                at = np.minimum(place[:, column] + step, len(codes) - 1)
                inside = back[:, column] * (place[:, column] + step < ends)
                filters[row + step, :, k] = inside @ values[at]
                spread = inside[:, None] * model.filters[row + step, :, k]
                for side in range(2):
                    np.add.at(embeddings, codes[at, side], spread)
        row += width
    return [embeddings, filters, back.sum(axis=0), np.append(error @ hidden, error.sum())]


def _cut(logits: np.ndarray, toxic: np.ndarray, others: np.ndarray, false_alarm: float = 3.0) -> float:
    """The logit that tells texts apart best, midway between two of ``logits``, which ascend, with their numbers of texts.

    The share of other texts above it weighs ``false_alarm`` times as much as
    that of toxic texts below, since most texts of a corpus are not toxic.
    """
    missed, passed = (np.concatenate([[0], np.cumsum(x)]) for x in (toxic, others))
    wrong = missed / max(1, missed[-1]) + false_alarm * (1 - passed / max(1, passed[-1]))
    cuts = np.flatnonzero(wrong <= wrong.min() + 1e-9)
    edges = np.concatenate([[logits[0] - 1], (logits[1:] + logits[:-1]) / 2, [logits[-1] + 1]])
    gaps = np.concatenate([[0], np.diff(logits), [0]])
    return float(edges[cuts[gaps[cuts].argmax()]])


def _calibrate(encoded: DataFrame, model: ToxicityModel, languages: list[str]) -> None:
    """Put each language's threshold where all texts kept aside are told apart best."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        for batch, _, codes, starts in _decoded(batches):
            logits = np.concatenate([model.logits(own, begin, table) for own, begin in _pieces(codes, starts)])
            steps = pa.array(np.round(np.clip(logits, -50, 50) * _STEPS).astype(np.int64))
            yield pa.record_batch([batch.column(0), batch.column(1), steps], ["toxic", "lang", "steps"])

    judged = map_batches(encoded.where("aside"), judge, "toxic long, lang string, steps long").groupBy("lang", "steps").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("others"),
    ).toPandas()
    if judged.empty:
        return

    def best(rows: pd.DataFrame) -> float:
        sums = rows.groupby("steps")[["toxic", "others"]].sum().sort_index()
        return _cut(sums.index.to_numpy() / _STEPS, sums["toxic"].to_numpy(), sums["others"].to_numpy())

    model.thresholds[:] = best(judged)
    for number, name in enumerate(languages):
        rows = judged[judged["lang"] == name]
        if min(rows["toxic"].sum(), rows["others"].sum()) >= 10:
            model.thresholds[number] = best(rows)


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", passes: int = 6) -> ToxicityModel:
    """Train on every labelled document; a fifth of them, by a hash of their ids, is kept aside to set the thresholds.

    ``labels`` has the id and ``toxic`` (0 or 1). The documents' ``lang`` only
    teaches the model to recognise languages; without that column all texts are
    of one. Rows without a label are left out; a document labelled both 0 and 1 teaches both.
    """
    known = ready_to_join(labels.where(F.col("toxic").isin(0, 1)).select(F.col(key).alias("labelled"), F.col("toxic").cast("long").alias("toxic")).distinct())
    lang = F.coalesce(F.col("lang"), F.lit("")) if "lang" in docs.columns else F.lit("")
    docs = docs.select(F.col(key).alias("doc"), lang.alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    aside = F.pmod(F.xxhash64("labelled"), F.lit(5)) == 0
    rows = docs.join(known, F.col("doc") == F.col("labelled")).select("toxic", "lang", aside.alias("aside"), "text")
    encoded = map_batches(rows, _encode, _ENCODED).repartition(1 + known.count() // SHARE).persist(StorageLevel.DISK_ONLY)
    try:
        model, languages, share = _begin(encoded)
        for turn in range(passes):
            _improve(encoded, model, share, turn)
        _calibrate(encoded, model, languages)
    finally:
        encoded.unpersist()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with one more column, ``toxicity``: a score from 0 to 1 of each whole text.

    Null and empty texts are scored as texts without words. Repeated rows have
    equal scores. A column of that name is replaced.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        for batch in sliced(batches, place):
            scores = pa.array(model.scores(batch.column(place), table), pa.float64())
            yield pa.record_batch([*batch.columns, scores], [*batch.schema.names, "toxicity"])

    docs = docs.drop("toxicity")
    place = docs.columns.index(text)
    return map_batches(docs, add, StructType([*docs.schema.fields, StructField("toxicity", DoubleType())]))


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by a checksum of their ids, from which labels are never learned."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) == 1


def fitted_on(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model learned from those of ``docs`` that have labels and are not held out."""
    return fit_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of all ``documents``: ``doc_id``, ``held_out``, ``score`` and ``predicted``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fitted_on(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= DECISION).cast("int").alias("predicted"),
    )
