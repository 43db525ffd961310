"""Personal data in texts: exact patterns, extended by a skip-chain conditional random field.

The patterns find well-formed addresses and numbers. The field labels the
tokens around them: neighbours in the text share a potential, and so do equal
tokens anywhere in a document, so that one clear mention settles the others.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm.spans import Cover, Span, sampled, scan_spans
from tunelens.llm.storage import map_batches

KINDS = ("email", "ip", "card", "phone")
LABELS = (None, *KINDS)
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile("[0-9]+")
_HINT = re.compile("[0-9@]")
_TOKEN_END = re.compile(r"\S*+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of the others."""
    doubled = sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start, domain = free + len(before.rstrip(_LOCAL)), _DOMAIN.match(text, at + 1)
        free = at + 1
        if start < at and domain:
            free = domain.end()
            yield Span("email", start, free)
        at = text.find("@", free)


def find_personal_data(text: str) -> list[Span]:
    """Well-formed e-mail and IP addresses, card numbers and international phone numbers.

    Kinds may overlap one another. The time is linear in the text's length.
    """
    found = list(_emails(text))
    if _DIGITS.search(text):
        found += [Span("ip", *x.span()) for x in _IP.finditer(text) if all(len(y.lstrip("0")) < 4 and int(y[-3:]) < 256 for y in x[0].split("."))]
        for x in _CARD.finditer(text):
            digits = x[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append(Span("card", *x.span()))
        found += [Span("phone", *x.span()) for x in _PHONE.finditer(text) if 10 <= sum(map(len, _DIGITS.findall(x[0]))) <= 15]
    return found


@dataclass(frozen=True, slots=True)
class Token:
    """A word with a digit or @ in it, and the word before it."""

    text: str
    start: int
    before: str
    joined: bool

    @property
    def same(self) -> str:
        """What equal mentions have in common: digits alone for numbers, else the lower-case text."""
        digits = "".join(_DIGITS.findall(self.text))
        return digits if len(digits) > 5 and "@" not in self.text else self.text.strip(".,;:!?()<>\"'").lower()


def tokens_of(text: str) -> list[Token]:
    found, free = [], 0
    hint = _HINT.search(text)
    while hint:
        before = text[free:hint.start()]
        start = free + max(before.rfind(" "), before.rfind("\n"), before.rfind("\t")) + 1
        end = _TOKEN_END.match(text, hint.start()).end()
        words = text[free:start].rsplit(None, 1)[-1:]
        found.append(Token(text[start:end], start, words[-1].lower() if words else "", bool(found) and not words))
        free = end
        hint = _HINT.search(text, end)
    return found


_CONTEXTS = 64
_FEATURES = 24 + _CONTEXTS


def features(token: Token) -> list[int]:
    """Numbers of the features that hold for a token."""
    text = token.text.strip(",;:!?()<>\"'")
    digits = sum(map(len, _DIGITS.findall(text)))
    holds = (
        True, "@" in text, "@" in text and "." in text.rpartition("@")[2], text.startswith("+"), "-" in text, text.count(".") == 3,
        _DIGITS.fullmatch(text.replace(".", "")) is not None, digits == len(text), token.joined, text[:1].isalpha(),
        14 <= digits <= 19 and luhn("".join(_DIGITS.findall(text))),
    )
    size = 11 + int(np.searchsorted([1, 3, 4, 5, 7, 9, 10, 12, 14, 16, 17, 20], digits, side="right"))
    context = 24 + zlib.crc32(token.before.encode("utf-8", "replace")) % _CONTEXTS
    return [*np.flatnonzero(holds).tolist(), size, context]


def _links(tokens: list[list[Token]]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of neighbouring tokens, and pairs of equal tokens with the next equal one, over all documents."""
    near, far, number = [], [], 0
    for own in tokens:
        last: dict[str, int] = {}
        for place, token in enumerate(own):
            if token.joined:
                near.append((number - 1, number))
            if (earlier := last.get(token.same)) is not None and not (token.joined and earlier == number - 1):
                far.append((earlier, number))
            last[token.same] = number
            number += 1
    return np.array(near, dtype=np.int64).reshape(-1, 2), np.array(far, dtype=np.int64).reshape(-1, 2)


@dataclass
class SkipChainField:
    """Weights of a token's features, of neighbouring labels and of equal tokens' labels."""

    own: np.ndarray
    near: np.ndarray
    far: np.ndarray

    @classmethod
    def fit(cls, tokens: list[list[Token]], labels: np.ndarray, steps: int = 300, decay: float = 1e-4) -> SkipChainField:
        """Maximise the pseudo-likelihood of labelled tokens: each label given its token and linked labels."""
        kinds, count = len(LABELS), len(labels)
        rows = np.zeros((count, _FEATURES))
        for row, token in enumerate(x for own in tokens for x in own):
            rows[row, features(token)] = 1
        near, far = _links(tokens)
        truth = np.eye(kinds)[labels]
        model = cls(np.zeros((_FEATURES, kinds)), np.zeros((kinds, kinds)), np.zeros((kinds, kinds)))
        weights = (model.own, model.near, model.far)
        moments = [(np.zeros_like(x), np.zeros_like(x)) for x in weights]
        for step in range(1, steps + 1):
            scores = rows @ model.own
            for pairs, shared in ((near, model.near), (far, model.far)):
                np.add.at(scores, pairs[:, 1], shared[labels[pairs[:, 0]]])
                np.add.at(scores, pairs[:, 0], shared.T[labels[pairs[:, 1]]])
            error = (_softmax(scores) - truth) / max(1, count)
            slopes = [rows.T @ error]
            for pairs in (near, far):
                left, right = pairs.T
                slopes.append(truth[left].T @ error[right] + (truth[right].T @ error[left]).T)
            slopes[2] = (slopes[2] + slopes[2].T) / 2
            for weight, slope, (mean, square) in zip(weights, slopes, moments, strict=True):
                slope = slope + decay * weight
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                weight -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        return model

    def marginals(self, tokens: list[list[Token]], rounds: int = 8) -> np.ndarray:
        """Each token's label probabilities by loopy message passing over all links at once."""
        held = [features(x) for own in tokens for x in own]
        scores = np.add.reduceat(self.own[np.concatenate(held)], np.cumsum([0, *map(len, held[:-1])]))
        near, far = _links(tokens)
        source = np.concatenate([near[:, 0], near[:, 1], far[:, 0], far[:, 1]])
        target = np.concatenate([near[:, 1], near[:, 0], far[:, 1], far[:, 0]])
        ends = np.cumsum([0, len(near), len(near), len(far), len(far)])
        tables = [(slice(a, b), np.exp(x)) for a, b, x in zip(ends[:-1], ends[1:], (self.near, self.near.T, self.far, self.far.T))]
        back = np.arange(len(source))
        back = np.concatenate([back[len(near):2 * len(near)], back[:len(near)], back[2 * len(near) + len(far):], back[2 * len(near):2 * len(near) + len(far)]])
        messages, beliefs = np.zeros((len(source), scores.shape[1])), scores
        for _ in range(rounds if len(source) else 0):
            inner = beliefs[source] - messages[back]
            top = inner.max(axis=1, keepdims=True)
            new = np.exp(inner - top)
            for links, table in tables:
                new[links] = np.log(new[links] @ table)
            new += top
            messages = (messages + new - new.max(axis=1, keepdims=True)) / 2
            beliefs = scores.copy()
            np.add.at(beliefs, target, messages)
        return _softmax(beliefs)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _labels(tokens: list[Token], spans: list[Span]) -> list[int]:
    """Each token's kind, by the first pattern in order of ``KINDS`` that finds something in it; else 0."""
    covers = [(LABELS.index(kind), Cover([x for x in spans if x.kind == kind])) for kind in KINDS]
    return [next((label for label, cover in covers if cover.overlaps(x.start, x.start + len(x.text))), 0) for x in tokens]


def fit_field(docs: DataFrame, key: str = "doc_id", text: str = "text", sample_docs: int = 2000, sample_tokens: int = 50_000,
              sample_length: int = 200) -> SkipChainField:
    """Learn from a bounded sample: at most ``sample_tokens`` tokens labelled by the patterns, in ``sample_docs`` documents.

    Of longer tokens the first ``sample_length`` characters teach. Whole tokens are scored.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, own in enumerate(x or "" for x in batch.column(1).to_pylist()):
                spans, tokens = find_personal_data(own), tokens_of(own)
                if tokens:
                    yield pa.record_batch({
                        "doc": pa.array([batch.column(0)[number].as_py()] * len(tokens), pa.int64()), "start": pa.array([x.start for x in tokens], pa.int64()),
                        "token": [x.text[:sample_length] for x in tokens], "before": [x.before[:sample_length] for x in tokens],
                        "joined": [x.joined for x in tokens], "label": pa.array(_labels(tokens, spans), pa.int64()),
                    })

    rows = (
        map_batches(sampled(docs, key, text, sample_docs), label, "doc long, start long, token string, before string, joined boolean, label long")
        .orderBy(F.xxhash64("doc"), "doc", "start").limit(sample_tokens).toPandas()
    )
    documents = [
        [Token(x.token, x.start, x.before, x.joined and place > 0) for place, x in enumerate(own.itertuples())]
        for _, own in rows.groupby("doc", sort=False)
    ]
    return SkipChainField.fit(documents, rows["label"].to_numpy())


def scan_personal_data(docs: DataFrame, field: SkipChainField, key: str = "doc_id", text: str = "text", certainty: float = 0.95) -> DataFrame:
    """One row per document with the personal data in it.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``
    (finds of the patterns), ``base_sha256`` (of their spans) and ``spans``:
    all finds as ``kind:start:end`` in characters, joined by commas. Tokens
    that no pattern covers are added where ``field`` is at least ``certainty``
    sure of a kind. Null and empty texts have none; repeated rows are scanned
    each. Other columns are ignored.
    """
    def added(texts: list[str], found: list[list[Span]]) -> list[list[Span]]:
        tokens = [tokens_of(x) for x in texts]
        more: list[list[Span]] = [[] for _ in texts]
        if any(tokens):
            sure = iter(field.marginals(tokens))
            for own, base, out in zip(tokens, found, more, strict=True):
                cover = Cover(base)
                for token, odds in zip(own, sure):
                    best = int(odds.argmax())
                    end = token.start + len(token.text)
                    if best and odds[best] >= certainty and not cover.overlaps(token.start, end):
                        out.append(Span(LABELS[best], token.start, end))
        return more

    return scan_spans(docs, key, text, KINDS, find_personal_data, added, KINDS)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all ``documents``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return scan_personal_data(docs, fit_field(docs))
