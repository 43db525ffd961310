"""Model replies through a stand-in client, and the genre trend over given labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import norm_rows
from tunelens.operators import replies
from tunelens.operators.cleaning import clean_listens
from tunelens.schema import RAW_COLUMNS, RAW_SCHEMA


def made_up_listens(spark):
    # Plays made up for the test.
    data = [(1, "Alpha", 1704067200000), (1, "Alpha", 1704070800000), (2, "Beta", 1704067200000),
            (2, "Alpha", 1706745600000), (None, "Beta", 1706745600000), (3, None, 1706745600000)]
    rows = []
    for user, artist, ts in data:
        row = dict.fromkeys(RAW_COLUMNS)
        row.update(userId=user, artist=artist, ts=ts, level="free", state="CA", duration=100.0)
        rows.append(tuple(row[c] for c in RAW_COLUMNS))
    return clean_listens(spark.createDataFrame(rows, RAW_SCHEMA))


def test_ask_records_replies_and_errors(spark):
    def echo(pairs):
        if any("boom" in user for _, user in pairs):
            raise RuntimeError("service unavailable")
        return [f"{system}|{user.upper()}" for system, user in pairs]

    df = spark.createDataFrame([("s", "hello"), ("s", "boom"), (None, "x")], "sys string, msg string")
    got = {r.msg: (r.reply, r.error) for r in replies.ask(df.repartition(3), echo, "msg", "sys", batch_size=1).collect()}
    assert got["hello"] == ("s|HELLO", None)
    assert got["boom"][0] is None and "service unavailable" in got["boom"][1]
    assert got["x"] == ("None|X", None)


def test_genre_labels_and_monthly_trend(spark):
    listens = made_up_listens(spark)

    def labeller(pairs):
        return ["Rock, Pop" if "Alpha" in user else "pop" for _, user in pairs]

    labels = replies.artist_genre_labels(listens, labeller)
    assert {r.artist: sorted(r.genres) for r in labels.collect()} == {"Alpha": ["pop", "rock"], "Beta": ["pop"]}
    trend = replies.genre_monthly_trend(listens, labels)
    expected = [("pop", 2024, 1, 3, 2), ("rock", 2024, 1, 2, 1), ("pop", 2024, 2, 2, 1), ("rock", 2024, 2, 1, 1)]
    assert norm_rows(trend.collect()) == norm_rows(expected)


def test_summaries_carry_the_prompts(spark):
    listens = made_up_listens(spark)
    out = replies.genre_summaries(listens, lambda pairs: ["three genres" for _ in pairs]).collect()
    assert {r.scope for r in out} == {"Nationwide", "CA"}
    assert all(r.summary == "three genres" and r.prompt.startswith("These are") for r in out)
    styles = replies.style_summaries(listens, lambda pairs: [s for s, _ in pairs]).where(F.col("scope") == "CA")
    assert styles.collect()[0].summary == "You describe music genres."
