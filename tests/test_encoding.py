"""Encoding repair: fixed vectors, Python models of both modes, and laws."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_root
from tunelens.functions.encoding import repair_columns, repair_text, repair_text_legacy

# (input, default mode, legacy mode); \x escapes are code points.
VECTORS = [
    (None, None, None),
    ("Plain", "Plain", "Plain"),
    ("Caf\xe9", "Caf\xe9", "Caf\xe9"),
    ("Caf\xc3\xa9", "Caf\xe9", "Caf�"),
    ("Caf\xc3\x83\xc2\xa9", "Caf\xe9", "Caf\xe9"),
    ("Caf\xc3\x83\xc2\x83\xc3\x82\xc2\xa9", "Caf\xc3\xa9", "Caf\xc3\xa9"),
    ("Caf\xc3\xa9?", "Caf\xe9?", "Caf\xc3\xa9?"),
    ("Ж", "Ж", "Ж"),
    ("\xd0\x96", "Ж", "\xd0\x96"),
    ("\xc3\x90\xc2\x96", "Ж", "Ж"),
    ("It\xe2€™s", "It\xe2€™s", "It\xe2€™s"),
    ("  Caf\xc3\xa9  ", "  Caf\xe9  ", "  Caf�  "),
    ("", "", ""),
]


def default_model(x):
    """The default repair in plain Python: up to two strict layers."""
    def layer(s):
        try:
            return s.encode("latin-1").decode("utf-8")
        except (UnicodeEncodeError, UnicodeDecodeError):
            return None
    if x is None:
        return None
    once = layer(x)
    if once is None:
        return x
    twice = layer(once)
    return once if twice is None else twice


def legacy_model(x):
    """The legacy repair in plain Python: replacement decoding, '?' guard."""
    if x is None:
        return None
    try:
        d1 = x.encode("latin-1").decode("utf-8", errors="replace")
    except UnicodeEncodeError:
        return x
    if d1 == x or "?" in d1:
        return x
    try:
        d2 = d1.encode("latin-1").decode("utf-8", errors="replace")
    except UnicodeEncodeError:
        return x
    return d2 if d2 != d1 and "?" not in d2 else d1


def repaired(spark, values):
    """(input, default, legacy) per value, checking the staged column repair agrees."""
    df = spark.createDataFrame([(v,) for v in values], "x string")
    staged = repair_columns(df.select("x", F.col("x").alias("d")), ["d"], "default")
    staged = repair_columns(staged.select("x", "d", F.col("x").alias("l")), ["l"], "legacy")
    rows = staged.select("x", "d", "l", repair_text("x").alias("d1"), repair_text_legacy("x").alias("l1")).collect()
    for r in rows:
        assert (r.d, r.l) == (r.d1, r.l1), r.x
    return [(r.x, r.d, r.l) for r in rows]


def test_vectors(spark):
    got = repaired(spark, [v[0] for v in VECTORS])
    assert got == VECTORS


def test_models_agree_with_vectors():
    for x, d, legacy in VECTORS:
        assert default_model(x) == d
        assert legacy_model(x) == legacy


def misencode(text: str, layers: int) -> str:
    for _ in range(layers):
        text = text.encode("utf-8").decode("latin-1")
    return text


texts = st.text(alphabet=st.characters(min_codepoint=1, max_codepoint=0x3000, exclude_categories=["Cs"]),
                max_size=12)
latin1 = st.text(alphabet=st.characters(min_codepoint=0, max_codepoint=0xFF), max_size=12)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(texts, latin1, st.tuples(texts, st.integers(0, 3)).map(lambda t: misencode(*t))),
                min_size=1, max_size=40))
def test_both_modes_match_python_models(spark, values):
    for x, d, legacy in repaired(spark, values):
        assert d == default_model(x), (x, d)
        assert legacy == legacy_model(x), (x, legacy)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(max_codepoint=0x7F), max_size=20), min_size=1, max_size=30))
def test_ascii_is_unchanged(spark, values):
    for x, d, legacy in repaired(spark, values):
        assert d == x and legacy == x


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_real_names_match_models(spark, scale):
    raw = spark.read.parquet(str(data_root() / scale / "listen_events.parquet"))
    names = raw.select(F.explode(F.array("artist", "song")).alias("x")).distinct()
    rows = names.select("x", repair_text("x").alias("d"), repair_text_legacy("x").alias("l")).collect()
    assert rows
    for r in rows:
        assert r.d == default_model(r.x), r.x
        assert r.l == legacy_model(r.x), r.x


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_damage_counts_match_models(spark, scale):
    from collections import Counter

    from tunelens.operators.cleaning import encoding_damage_counts

    raw = spark.read.parquet(str(data_root() / scale / "listen_events.parquet"))
    got = {r.column: r for r in encoding_damage_counts(raw).collect()}
    for column in ("artist", "song"):
        values = Counter(r[0] for r in raw.select(column).collect() if r[0] is not None)
        expected = Counter()
        for x, n in values.items():
            d, legacy = default_model(x), legacy_model(x)
            expected["values"] += n
            expected["changed_default"] += n * (d != x)
            expected["changed_legacy"] += n * (legacy != x)
            expected["modes_disagree"] += n * (d != legacy)
            expected["replacement_char"] += n * ("�" in legacy and "�" not in x)
        row = got[column]
        assert {k: row[k] for k in expected} == dict(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_legacy_repair_table_matches_model(spark, scale):
    from collections import Counter

    from tunelens.plans import audits

    root = str(data_root() / scale)
    raw = spark.read.parquet(f"{root}/listen_events.parquet")
    got = {(r.column, r.raw): (r.repaired, r.plays) for r in audits.repair_encoding_legacy(spark, root).collect()}
    expected = {}
    for column in ("artist", "song"):
        counts = Counter(r[0] for r in raw.select(column).collect() if r[0] is not None)
        for x, n in counts.items():
            expected[(column, x)] = (legacy_model(x), n)
    assert got == expected


def test_unknown_repair_mode_is_refused(spark):
    from tunelens.functions.encoding import repair

    df = spark.createDataFrame([("x",)], "artist string")
    with pytest.raises(ValueError):
        repair("artist", "loose")
    with pytest.raises(ValueError):
        repair_columns(df, ["artist"], "loose")
