"""Secrets in texts: exact patterns, extended by automata that learned what credentials look like.

Labelled credentials are merged, state by state, into probabilistic automata
(the ALERGIA method). Another automaton learns ordinary long words the same
way, without those that look like credentials no pattern covers. A candidate
is a secret if the credentials' automaton explains it far better.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm.spans import Cover, Span, sampled, scan_spans
from tunelens.llm.storage import checkpointed, map_batches

PATTERN_KINDS = ("assign", "access", "hex")
#: ``format`` marks finds of the automata.
KINDS = (*PATTERN_KINDS, "format")
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]++")
_HEX = re.compile("[0-9a-f]{16,}+")
_CANDIDATE = re.compile("[A-Za-z0-9+/_.=-]{12,}+")
_DIGIT = re.compile("[0-9]")
_LETTER_OR_DIGIT = re.compile("[A-Za-z0-9]")


def find_secrets(text: str) -> list[Span]:
    """Values assigned to credential names, access keys and long hexadecimal strings."""
    lower, found = text.lower(), []
    if any(x in lower for x in _NAMES):
        found += [Span("assign", *x.span()) for x in _ASSIGN.finditer(text) if len(x[2]) >= 12]
    if "AKIA" in text:
        found += [Span("access", *x.span()) for x in _ACCESS.finditer(text) if len(x[0]) >= 18]
    if _DIGIT.search(text) or _HEX.search(text):
        found += [Span("hex", *x.span()) for x in _HEX.finditer(text)]
    return found


def symbols(text: str) -> str:
    """The text with each character replaced by the class it is drawn from."""
    return text.translate(_CLASSES)


_CLASS_SIZES = {"0": 10, "f": 6, "z": 20, "F": 6, "Z": 20}
_CLASSES = {
    ord(x): name for name, members in
    {"0": "0123456789", "f": "abcdef", "z": "ghijklmnopqrstuvwxyz", "F": "ABCDEF", "Z": "GHIJKLMNOPQRSTUVWXYZ"}.items() for x in members
}


@dataclass
class _Node:
    ends: int = 0
    count: int = 0
    uses: Counter = field(default_factory=Counter)
    next: dict[str, int] = field(default_factory=dict)


class FormatAutomaton:
    """A probabilistic automaton over character classes, inferred from example strings."""

    def __init__(self, examples: list[str], alpha: float = 0.05) -> None:
        self.nodes, self.alpha = [_Node()], alpha
        for text in examples:
            at = 0
            self.nodes[0].count += 1
            for symbol in symbols(text):
                self.nodes[at].uses[symbol] += 1
                if symbol not in self.nodes[at].next:
                    self.nodes[at].next[symbol] = len(self.nodes)
                    self.nodes.append(_Node())
                at = self.nodes[at].next[symbol]
                self.nodes[at].count += 1
            self.nodes[at].ends += 1
        self._merge_states()

    def _merge_states(self) -> None:
        """Fold each state next to the settled ones into the first of them that it is compatible with."""
        settled, seen = [0], {0}
        while True:
            edge = next(((a, s, b) for a in settled for s, b in sorted(self.nodes[a].next.items()) if b not in seen), None)
            if edge is None:
                break
            source, symbol, node = edge
            for known in settled:
                if self._alike(known, node):
                    self.nodes[source].next[symbol] = known
                    self._fold(known, node)
                    break
            else:
                settled.append(node)
                seen.add(node)
        number = {node: n for n, node in enumerate(settled)}
        self.nodes = [self.nodes[x] for x in settled]
        for node in self.nodes:
            node.next = {symbol: number[x] for symbol, x in node.next.items()}

    def _differ(self, hits: int, total: int, other_hits: int, other_total: int) -> bool:
        bound = math.sqrt(math.log(2 / self.alpha) / 2) * (1 / math.sqrt(total) + 1 / math.sqrt(other_total))
        return abs(hits / total - other_hits / other_total) > bound

    def _alike(self, left: int, right: int) -> bool:
        waiting = [(left, right)]
        while waiting:
            left, right = waiting.pop()
            a, b = self.nodes[left], self.nodes[right]
            if not a.count or not b.count:
                continue
            if self._differ(a.ends, a.count, b.ends, b.count):
                return False
            for symbol in a.uses.keys() | b.uses.keys():
                if self._differ(a.uses[symbol], a.count, b.uses[symbol], b.count):
                    return False
                if symbol in a.next and symbol in b.next:
                    waiting.append((a.next[symbol], b.next[symbol]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to the automaton from ``into`` on."""
        waiting = [(into, tree)]
        while waiting:
            into, tree = waiting.pop()
            a, b = self.nodes[into], self.nodes[tree]
            a.ends, a.count = a.ends + b.ends, a.count + b.count
            a.uses.update(b.uses)
            for symbol, node in b.next.items():
                if symbol in a.next:
                    waiting.append((a.next[symbol], node))
                else:
                    a.next[symbol] = node

    def log_likelihood(self, text: str) -> float:
        """Mean log-probability of the characters; unseen steps are smoothed and go back to the start."""
        at, total = 0, 0.0
        for symbol in symbols(text):
            node = self.nodes[at]
            total += math.log((node.uses[symbol] + 0.1) / (node.count + 1.0) / _CLASS_SIZES.get(symbol, 1))
            at = node.next.get(symbol, 0)
        return total / max(1, len(text))


@dataclass
class SecretFormats:
    """Automata of credentials, by kind, and of ordinary words, with the lowest score that counts."""

    credentials: dict[str, FormatAutomaton]
    ordinary: FormatAutomaton
    threshold: float

    def score(self, text: str) -> float:
        """How much better a credential format explains the text than ordinary words do."""
        return max((x.log_likelihood(text) for x in self.credentials.values()), default=-math.inf) - self.ordinary.log_likelihood(text)


def _candidates(text: str, base: list[Span]) -> Iterator[Span]:
    """Long unbroken strings with letters and digits that no pattern covers."""
    cover = Cover(base)
    for found in _CANDIDATE.finditer(text) if _DIGIT.search(text) else ():
        if _DIGIT.search(found[0]) and any(map(str.isalpha, found[0])) and not cover.overlaps(*found.span()):
            yield Span("format", *found.span())


def _random_keys(count: int = 400, length: int = 32) -> list[str]:
    """Keys of random letters and digits, the format of credentials that no labelled one resembles; the same ones each time."""
    rng = random.Random(0)
    return ["".join(rng.choices(string.ascii_letters + string.digits, k=length)) for _ in range(count)]


def _agreement(strings: list[str]) -> float:
    """How often two of these equally long strings have the same letter or digit at a place."""
    places = [Counter(x) for x in zip(*strings) if _LETTER_OR_DIGIT.match(x[0])]
    pairs = len(strings) * (len(strings) - 1) * len(places)
    return sum(n * (n - 1) for x in places for n in x.values()) / pairs if pairs else 0.0


def _ordinary(strings: list[str], credentials: dict[str, FormatAutomaton], agreement: float = 0.35) -> list[str]:
    """Ordinary strings: the unlabelled ones without those that may be credentials.

    Strings with digits are left out if credentials explain them better than
    words without digits do, unless strings of their layout agree in many
    places, as dates do and keys do not. Every fifth word is also given with a
    number after it, so that digits alone do not make a word look like a key.
    """
    found, layouts = [x for x in strings if not _DIGIT.search(x)], defaultdict(list)
    found += [f"{x}{('', '.', '-', '/')[n % 4]}{n * 7919 % 10 ** (n // 4 % 4 + 1)}" for n, x in enumerate(found[::5])]
    model = SecretFormats(credentials, FormatAutomaton(found), 0.0)
    for text in strings:
        if _DIGIT.search(text):
            layouts[_LETTER_OR_DIGIT.sub("x", text)].append(text)
    for group in layouts.values():
        alike = _agreement(group) >= agreement
        found += [x for x in group if alike or model.score(x) <= 0]
    return found


def _quantile(values: list[float], share: float, default: float) -> float:
    return sorted(values)[round(share * (len(values) - 1))] if values else default


def learn_formats(docs: DataFrame, key: str = "doc_id", text: str = "text", sample_docs: int = 5000, sample_strings: int = 2000,
                  sample_length: int = 128) -> SecretFormats:
    """Infer the automata from at most ``sample_docs`` documents.

    Of each kind of credential, of ordinary strings with digits and of those
    without, at most ``sample_strings`` are taken, chosen by a hash; of longer
    ones the first ``sample_length`` characters teach. Whole strings are scored.
    Finds of the patterns are the labelled credentials. Long strings outside
    them are ordinary, but for those that may be credentials themselves. One
    in five strings is not learned from: the threshold lies above the scores of
    99% of such ordinary strings, and below those of 95% of such credentials.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for own in (x or "" for x in batch.column(0).to_pylist()):
                base = find_secrets(own)
                cover = Cover(base)
                rows += [(x.kind, re.split("""[:=]\\s*["']?""", own[x.start:x.end], maxsplit=1)[-1][:sample_length]) for x in base]
                rows += [("", x[0][:sample_length]) for x in _CANDIDATE.finditer(own) if not cover.overlaps(*x.span())]
            yield pa.record_batch([pa.array([x[k] for x in rows], pa.string()) for k in range(2)], ["kind", "value"])

    strings = checkpointed(map_batches(sampled(docs, key, text, sample_docs).select("text"), label, "kind string, value string").distinct())
    groups = [*(F.col("kind") == x for x in PATTERN_KINDS), *((F.col("kind") == "") & (F.col("value").rlike("[0-9]") == x) for x in (True, False))]
    found = [
        tuple(row) for group in groups
        for row in strings.filter(group).orderBy(F.xxhash64("value"), "value").limit(sample_strings).collect()
    ]
    by_kind = {kind: [value for own, value in found if own == kind] for kind in PATTERN_KINDS}

    def taught(values: list[str]) -> list[str]:
        return [x for n, x in enumerate(values) if n % 5 != 4]

    credentials = {k: FormatAutomaton(taught(v)) for k, v in by_kind.items() if v} | {"random": FormatAutomaton(_random_keys())}
    ordinary = _ordinary([value for kind, value in found if not kind], credentials)
    model = SecretFormats(credentials, FormatAutomaton(taught(ordinary)), 0.0)
    highest = _quantile([model.score(x) for x in ordinary[4::5]], 0.99, -math.inf) + 0.25
    lowest = _quantile([model.score(x) for v in by_kind.values() for x in v[4::5]], 0.05, math.inf)
    model.threshold = max(0.5, min(highest, lowest))
    return model


def scan_secrets(docs: DataFrame, formats: SecretFormats, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the secrets in it.

    Returns ``doc_id``, ``n_assign``, ``n_access`` and ``n_hex`` (finds of the
    patterns), ``base_sha256`` (of their spans) and ``spans``: all finds as
    ``kind:start:end`` in characters, joined by commas, with those of the
    automata as kind ``format``. Null and empty texts have none; repeated rows
    are scanned each. Other columns are ignored.
    """
    def added(texts: list[str], found: list[list[Span]]) -> list[list[Span]]:
        return [
            [x for x in _candidates(own, base) if formats.score(own[x.start:x.end]) > formats.threshold]
            for own, base in zip(texts, found, strict=True)
        ]

    return scan_spans(docs, key, text, KINDS, find_secrets, added, PATTERN_KINDS)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all ``documents``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return scan_secrets(docs, learn_formats(docs))
