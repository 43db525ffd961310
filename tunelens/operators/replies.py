"""Send request texts to a language model from inside Spark tasks, and use its labels.

The dashboard's genre panel asks a language model about the leading artists
of a scope.  ``ask`` sends a column of requests through a caller-supplied
client in Arrow batches inside the executors (``mapInPandas``), so requests
are spread over the cluster, a failed call becomes a recorded error instead
of a failed job, and nothing passes through the driver.

A client is any picklable callable ``client(requests) -> replies`` taking a
list of ``(system, user)`` message pairs and returning one reply string per
pair.  ``chat_completions_client`` builds one for an HTTP chat-completions
endpoint using only the standard library.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelens.operators import prompts as prompt_tables
from tunelens.operators.trends import artist_month_users

Client = Callable[[list[tuple[str | None, str]]], list[str]]


def chat_completions_client(url: str, model: str, api_key: str | None = None, timeout: float = 60.0,
                            max_tokens: int | None = None) -> Client:
    """A client for an HTTP chat-completions endpoint (one request per message pair).

    Replies are whole unless ``max_tokens`` cuts them.
    """

    def send(requests: list[tuple[str | None, str]]) -> list[str]:
        replies = []
        for system, user in requests:
            messages = ([{"role": "system", "content": system}] if system else []) + \
                [{"role": "user", "content": user}]
            limit = {} if max_tokens is None else {"max_tokens": max_tokens}
            body = json.dumps({"model": model, "messages": messages, **limit}).encode()
            headers = {"Content-Type": "application/json"}
            if api_key:
                headers["Authorization"] = f"Bearer {api_key}"
            req = urllib.request.Request(url, data=body, headers=headers, method="POST")
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                payload = json.loads(resp.read().decode("utf-8"))
            replies.append(payload["choices"][0]["message"]["content"].strip())
        return replies

    return send


def ask(requests: DataFrame, client: Client, user_col: str, system_col: str | None = None,
        batch_size: int = 16) -> DataFrame:
    """Add ``reply`` and ``error`` columns: the model's answer to each row's request.

    Rows are sent ``batch_size`` at a time; a batch whose call fails gets the
    error text in ``error`` and a NULL ``reply``, so one bad call does not
    fail the job.  Spark retries a lost task as a whole.
    """
    out_schema = T.StructType(
        requests.schema.fields
        + [T.StructField("reply", T.StringType()), T.StructField("error", T.StringType())]
    )

    def call(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            replies, errors = [], []
            for start in range(0, len(frame), batch_size):
                part = frame.iloc[start:start + batch_size]
                systems = part[system_col].tolist() if system_col else [None] * len(part)
                pairs = list(zip(systems, part[user_col].tolist()))
                try:
                    got = list(client(pairs))
                    if len(got) != len(pairs):
                        raise ValueError(f"client returned {len(got)} replies for {len(pairs)} requests")
                    replies += got
                    errors += [None] * len(pairs)
                except Exception as exc:
                    replies += [None] * len(pairs)
                    errors += [f"{type(exc).__name__}: {exc}"] * len(pairs)
            yield frame.assign(reply=replies, error=errors)

    return requests.mapInPandas(call, out_schema)


def genre_summaries(listens: DataFrame, client: Client, n: int = 50) -> DataFrame:
    """Per scope, the model's short reply naming the leading genres of the top ``n`` artists."""
    return ask(prompt_tables.genre_prompts(listens, n), client, "prompt").select(
        "scope", "artists", "prompt", F.col("reply").alias("summary"), "error"
    )


def style_summaries(listens: DataFrame, client: Client, n: int = 10) -> DataFrame:
    """Per scope, the model's two or three sentences on the style of the top ``n`` artists."""
    return ask(prompt_tables.style_prompts(listens, n), client, "user_message", "system_message").select(
        "scope", "artists", F.col("reply").alias("summary"), "error"
    )


GENRE_LABEL_SYSTEM = "You label music artists with genres."
GENRE_LABEL_PREFIX = "List the music genres of the artist "
GENRE_LABEL_SUFFIX = " as a comma-separated list of genre names, nothing else."


def artist_genre_labels(listens: DataFrame, client: Client) -> DataFrame:
    """``artist, genres``: one or more lower-cased genre names per distinct artist.

    Each distinct non-NULL artist is asked once; the reply is split on commas.
    """
    artists = listens.where(F.col("artist").isNotNull()).select("artist").distinct()
    requests = artists.select(
        "artist",
        F.lit(GENRE_LABEL_SYSTEM).alias("system"),
        F.concat(F.lit(GENRE_LABEL_PREFIX), F.col("artist"), F.lit(GENRE_LABEL_SUFFIX)).alias("user"),
    )
    replied = ask(requests, client, "user", "system")
    genres = F.array_distinct(F.filter(
        F.transform(F.split(F.lower(F.col("reply")), ","), lambda g: F.trim(g)),
        lambda g: g != F.lit(""),
    ))
    return replied.select("artist", genres.alias("genres"), "error")


def genre_monthly_trend(listens: DataFrame, labels: DataFrame) -> DataFrame:
    """Plays and listeners per genre and UTC month: ``genre, year, month, plays, listeners``.

    ``labels`` maps ``artist`` to an array ``genres``.  Plays are first
    combined per (artist, month, listener); the labels join that small table
    (one row per artist, so it broadcasts when small and shuffles otherwise),
    and a listener of several artists of one genre counts once for it.
    """
    per_user = artist_month_users(listens)
    labelled = per_user.join(labels.select("artist", "genres"), on="artist", how="inner")
    by_genre = (
        labelled.select(F.explode("genres").alias("genre"), "year", "month", "userId", "plays")
        .groupBy("genre", "year", "month", "userId")
        .agg(F.sum("plays").alias("plays"))
    )
    return by_genre.groupBy("genre", "year", "month").agg(
        F.sum("plays").cast("long").alias("plays"),
        F.count("userId").alias("listeners"),
    )
