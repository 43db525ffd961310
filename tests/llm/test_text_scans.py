"""Licence, personal-data and secret scans against plain regular expressions."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tunelens.llm import licenses, personal_data, secrets
from tunelens.llm.words import ALPHANUMERIC, SPACED, hash_words, sliced

# All texts, numbers and credentials below are made up for the tests.
ODD_TEXTS = ["", " ", "x", "É_a CC BY cc-by", "all rights reserved all rights reserved", "a" * 300_000, "token= " * 500, "1" * 50_000]


def _plain_personal(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [
        ("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))
    ]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = [int(x) for x in m[0] if x.isdigit()][::-1]
        total = sum(digits[::2]) + sum(2 * x - 9 * (x > 4) for x in digits[1::2])
        if 14 <= len(digits) <= 19 and total % 10 == 0:
            found.append(("card", *m.span()))
    return sorted(found + [
        ("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15
    ])


def test_personal_data_patterns_equal_plain_search():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice("a@.1+- 7(b_") for _ in range(rng.randint(0, 30)))
        assert sorted(map(tuple, personal_data.find_personal_data(text))) == _plain_personal(text), text


def test_secret_patterns_equal_plain_search():
    rng = random.Random(2)
    parts = ["token", "PassWord", "api_key", "apikey", " ", ": ", '"', "=", "AKIA", "Z9", "deadbeef01", "x-y.z/12345678", "ſecret"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
        expected = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 12]
        expected += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        expected += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert sorted(map(tuple, secrets.find_secrets(text))) == sorted(expected), text


def test_repeated_mentions_agree():
    """A number that its neighbours make doubtful takes the kind of its equal mention."""
    texts = [f"call me +1415555{n:04d} now, or her on +1415555{n:04d}" for n in range(200)] + [f"code {n} of {n + 1}" for n in range(200)]
    tokens = [personal_data.tokens_of(x) for x in texts]
    labels = [label for x, own in zip(texts, tokens) for label in personal_data._labels(own, personal_data.find_personal_data(x))]
    field = personal_data.SkipChainField.fit(tokens, personal_data.np.array(labels))
    odds = field.marginals([personal_data.tokens_of("call me +14155559999 now. later call 14155559999 or code 7")])
    phone = personal_data.LABELS.index("phone")
    alone = field.marginals([personal_data.tokens_of("later call 14155559999 or code 7")])
    assert odds[0, phone] > 0.9 and odds[1, phone] > alone[0, phone] and odds[2].argmax() == 0


def test_formats_separate_held_out_credentials_from_words():
    rng = random.Random(3)
    keys = ["".join(rng.choice("0123456789abcdef") for _ in range(32)) for _ in range(300)]
    words = [f"{''.join(rng.choice('aeioustrn') for _ in range(rng.randint(9, 14)))}.example{rng.randint(0, 99)}.com" for _ in range(300)]
    model = secrets.SecretFormats({"hex": secrets.FormatAutomaton(keys[:200])}, secrets.FormatAutomaton(words[:200]), 0.5)
    assert sum(model.score(x) > 0.5 for x in keys[200:]) >= 98
    assert sum(model.score(x) > 0.5 for x in words[200:]) == 0


def test_credentials_that_no_pattern_covers_are_found(spark):
    """Unlabelled keys are reported although the formats are learned from the texts that hold them."""
    rng = random.Random(5)

    def drawn(alphabet, *sizes):
        return "-".join("".join(rng.choice(alphabet) for _ in range(n)) for n in sizes)

    mixed = "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789"
    keys = [drawn("0123456789abcdef", 8, 4, 4, 4, 12) for _ in range(60)] + [f"Kx7{drawn(mixed, 32)}" for _ in range(60)]
    texts = [f"the {drawn('aeioustrn', 14)} at {drawn('aeioustrn', 12)}{n % 10}.example.com on 2024-0{n % 9 + 1}-1{n % 7}T0{n % 8}" for n in range(600)]
    texts += [f'{drawn("aeioustrn", 13)} token = "{drawn("0123456789abcdef", 40)}"' for _ in range(100)]
    docs = spark.createDataFrame([*enumerate(texts), *((1000 + n, f"use {x} here") for n, x in enumerate(keys))], "doc_id long, text string")
    found = {x.doc_id: x.spans for x in secrets.scan_secrets(docs, secrets.learn_formats(docs)).collect() if "format" in x.spans}
    assert len([x for x in found if x >= 1000]) >= 118 and not [x for x in found if x < 1000]


def test_formats_are_learned_from_every_kind(spark):
    """Many strings of one kind leave room for the others, and ordinary words are taken from the whole alphabet."""
    texts = [f"{n:04d}{n * 7919:012x}" for n in range(5000)] + [f"AKIA{n:016d}" for n in range(20)]
    texts += [f"{x}{'ordinary' * 2}{y}{z}" for x in "abcdefghijklmnopqrstuvwxyz" for y in "abcdefghij" for z in "abcdefghij"]
    formats = secrets.learn_formats(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), sample_docs=10_000)
    assert {"hex", "access"} <= formats.credentials.keys()
    assert formats.ordinary.nodes[0].uses["z"] > formats.ordinary.nodes[0].uses["f"]


def test_words_and_phrases_equal_plain_search():
    rng = random.Random(4)
    parts = ["CC", "by", "all", "Rights", "reserved", "general", "public", "license", "é", "x1", "-", " ", "\n", "_"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(2000)] + ODD_TEXTS
    words = hash_words(pa.array(texts), ALPHANUMERIC)
    found, _ = licenses.LicenseScanner(licenses.PHRASES, licenses.TEMPLATES).scan(words)
    fold = str.maketrans({chr(x): chr(x + 32) for x in range(65, 91)})
    for row, text in enumerate(texts):
        plain = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(fold))
        assert len(plain) == words.counts[row]
        expected = [
            (at, label) for phrase, label in licenses.PHRASES.items()
            for at in range(len(plain)) if plain[at:at + phrase.count(" ") + 1] == phrase.split()
        ]
        assert sorted(found.get(row, [])) == sorted(expected)


def test_wordings_are_found_despite_changes():
    text = licenses.TEMPLATES["mit"].replace("person", "man or woman").upper()
    _, spans = licenses._scanner().scan(hash_words(pa.array([f"intro {text} end", "free of charge"]), ALPHANUMERIC))
    assert [x.label for x in spans[0]] == ["mit"] and 1 not in spans


@pytest.mark.parametrize("text, label", [
    ("Released under the MIT License.", "mit"), ("Licensed under the Apache License, Version 2.0.", "apache-2.0"),
    ("Licensed under the Apache License, Version 1.1.", "apache-1.1"), ("Distributed under the 3-Clause BSD licence", "bsd"),
    ("Available under the terms of the Mozilla Public License 2.0", "mpl-2.0"), ("SPDX-License-Identifier: ISC", "isc"),
    ("licensed under CC BY-NC-SA 4.0", "cc-by-nc-sa"), ("Released under the GNU Lesser General Public License", "lgpl"),
    ("published under CC0", "cc0"), ("Released under the Unlicense", "unlicense"),
])
def test_one_sentence_notices_are_found(text, label):
    _, spans = licenses._scanner().scan(hash_words(pa.array([f"Some words. {text} More words.", "released under the bridge"]), ALPHANUMERIC))
    assert [(x.label, x.share) for x in spans[0]] == [(label, 1.0)] and 1 not in spans


@pytest.mark.parametrize("text, labels", [
    ("MIT License", "mit"), ("License: MIT", "mit"), ("License: Apache-2.0", "apache-2.0"), ("GPL-3.0-or-later", "gpl"),
    ("licensed under MIT or Apache-2.0", "apache-2.0,mit"), ("She worked under MIT professor Smith", ""), ("driving under ISC conditions", ""),
    (" ".join([licenses.TEMPLATES["mit"].split(", subject")[0][-120:]] * 8), ""), (licenses.TEMPLATES["mit"], "mit"), (licenses.TEMPLATES["bsd"], "bsd"),
])
def test_licence_labels(text, labels):
    _, spans = licenses._scanner().scan(hash_words(pa.array([f"Some words. {text}. More."]), ALPHANUMERIC))
    assert ",".join(sorted({x.label for x in spans.get(0, [])})) == labels


def test_texts_full_of_finds_take_linear_work():
    """Made-up texts: 200,000 numbers, and 20,000 keys between as many patterns' finds."""
    numbers = " ".join(str(n * 7919 % 10 ** 9) for n in range(200_000))
    tokens = personal_data.tokens_of(numbers)
    weights = [np.zeros((personal_data._FEATURES, 5)), np.eye(5), np.eye(5)]
    assert len(tokens) == 200_000 and personal_data.SkipChainField(*weights).marginals([tokens]).shape == (200_000, 5)
    text = " ".join(f"{n:032x} Kx7-{n}-abcdefghijklmnop" for n in range(20_000))
    assert len(list(secrets._candidates(text, secrets.find_secrets(text)))) == 20_000


def test_words_before_a_token_are_whole():
    long = "x" * 300
    assert [x.before for x in personal_data.tokens_of(f"a {long} 12345 b 6")] == [long, "b"]


def test_slices_hold_every_row_once():
    batch = pa.record_batch({"id": [1, 2, 3, 4], "text": ["a" * 10, None, "b" * 50, "c"]})
    parts = list(sliced(iter([batch]), 1, 12))
    assert [x for part in parts for x in part["id"].to_pylist()] == [1, 2, 3, 4] and len(parts) > 1
    assert hash_words(pa.array([None, ""], pa.string()), SPACED).counts.tolist() == [0, 0]


@pytest.mark.parametrize("module, scan", [
    (licenses, lambda docs: licenses.scan_licenses(docs)),
    (personal_data, lambda docs: personal_data.scan_personal_data(docs, personal_data.fit_field(docs))),
    (secrets, lambda docs: secrets.scan_secrets(docs, secrets.learn_formats(docs))),
])
def test_scans_take_odd_tables(spark, module, scan):
    schema = "doc_id long, text string, spans string, chosen string"
    rows = [(n, text, "x", "y") for n, text in enumerate([None, *ODD_TEXTS])] + [(None, "cc by", None, None), (1, "", "x", "y")]
    assert scan(spark.createDataFrame(rows, schema)).count() == len(rows)
    assert scan(spark.createDataFrame([], schema)).count() == 0
