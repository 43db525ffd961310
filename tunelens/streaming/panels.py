"""Live dashboard panels: Structured Streaming versions of the batch panels.

Each ``start_*`` function takes a stream of cleaned listens (see
``sources.listen_stream``), keeps the panel's aggregate as streaming state in
the checkpoint, and writes the result table after every micro-batch.  No
watermark is set: plays are counted however late they arrive, and every
state used here is bounded by a catalogue (artists, states, months, tiers)
or by the listener base, never by the number of plays.  Restarting a query
from its checkpoint resumes from the recorded progress; a batch replayed
after a failure rewrites the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunelens.functions.labels import exact_duration, mean_of, minutes_of, sum_seconds
from tunelens.functions.time import timestamp_to_ms, utc_date, utc_hour_start
from tunelens.operators.engagement import PAID, is_paid, kpi_labels, with_share
from tunelens.operators.rankings import top_n
from tunelens.plans.tables import LISTENS_CTE_SQL
from tunelens.streaming.sinks import publish, read_merged, read_published, upsert


def run_stream(df: DataFrame, output_mode: str, on_batch: Callable[[DataFrame, int], None],
               checkpoint: str, available_now: bool = True, processing_time: str | None = None,
               name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` writer and a checkpoint.

    ``available_now`` processes everything that has landed, in as many
    micro-batches as the source's limits give, then stops; otherwise the
    query runs continuously every ``processing_time``.  ``state_partitions``
    sets how many partitions the query's state is spread over; it is fixed
    when a checkpoint is first created, so size it for the largest state the
    query will hold (the session's shuffle partitions when not given).
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if state_partitions is None:
        return writer.start()
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        # The query copies the session's settings when it starts.
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def start_top_artists(listens: DataFrame, out: str, checkpoint: str, n: int = 10, **trigger) -> StreamingQuery:
    """Nationwide top ``n`` artists, rewritten after each batch: ``artist, total_streams``."""
    counts = listens.groupBy("artist").agg(F.count(F.lit(1)).alias("total_streams"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        publish(top_n(batch, n, "total_streams", "artist"), out)

    return run_stream(counts, "complete", on_batch, checkpoint, **trigger)


def start_artist_state_listens(listens: DataFrame, artist: str, out: str, checkpoint: str,
                               **trigger) -> StreamingQuery:
    """One artist's plays per state, kept current: ``artist, state, listens``."""
    counts = (
        listens.where(F.col("artist") == F.lit(artist))
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("listens"))
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        publish(batch.select(F.lit(artist).alias("artist"), "state", "listens"), out)

    return run_stream(counts, "complete", on_batch, checkpoint, **trigger)


def start_monthly_listening(listens: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Plays and minutes per (year, month, recorded tier); late plays update their month."""
    monthly = listens.groupBy("year", "month", "subscription").agg(
        F.count(F.lit(1)).alias("plays"),
        sum_seconds("duration").alias("seconds"),
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        publish(
            batch.select("year", "month", "subscription", "plays",
                         minutes_of(F.col("seconds")).alias("total_duration")),
            out,
        )

    return run_stream(monthly, "complete", on_batch, checkpoint, **trigger)


def start_monthly_listening_relabelled(listens: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Monthly minutes by tier, where a listener who ever paid counts as paid in every month.

    Once a listener first pays, the minutes of all their earlier months move to
    'paid'. ``<out>/listeners`` keeps each listener's seconds per month and
    tier, never their plays. Each batch adds its own to those of the batch
    before, so a batch that runs again adds to the same earlier ones.
    """
    months = ["year", "month", "month_name", "subscription"]

    def add_up(rows: DataFrame, keys: list[str], seconds: Column) -> DataFrame:
        return rows.groupBy(*keys).agg(seconds.cast("decimal(38,9)").alias("seconds"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark, version = batch.sparkSession, batch_id + 1
        played = add_up(batch, ["userId", *months], sum_seconds("duration"))
        if batch_id:
            earlier = read_published(spark, f"{out}/listeners", batch_id)
            played = add_up(played.unionByName(earlier), ["userId", *months], F.sum("seconds"))
        ever_paid = F.col("userId").isNotNull() & F.max(is_paid()).over(Window.partitionBy("userId"))
        tier = F.when(ever_paid, F.lit(PAID)).otherwise(F.col("subscription"))
        publish(played.withColumn("subscription", tier), f"{out}/listeners", version)
        monthly = add_up(read_published(spark, f"{out}/listeners", version), months, F.sum("seconds"))
        publish(monthly.select(*months, minutes_of(F.col("seconds")).alias("total_duration")), out, version)

    return run_stream(listens, "append", on_batch, checkpoint, **trigger)


def start_subscription_share(listens: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Nationwide plays per recorded tier with shares and labels, kept current."""
    counts = listens.groupBy("subscription").agg(F.count(F.lit(1)).alias("count"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        publish(with_share(batch, []).select("subscription", "count", "percentage", "label"), out)

    return run_stream(counts, "complete", on_batch, checkpoint, **trigger)


def start_kpis(listens: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Headline figures over all plays so far, as one row with labels.

    The state holds each listener's sums (a NULL id is one listener), combined
    before the shuffle however skewed the plays are. Changed listeners are
    merged into the table at ``<out>/listeners``, which gives the figures.
    """
    per_user = listens.groupBy("userId").agg(
        F.count("duration").alias("n_dur"),
        sum_seconds("duration").alias("dur"),
        F.sum(F.when(is_paid(), exact_duration())).alias("paid"),
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, f"{out}/listeners", ["userId"])
        row = read_merged(batch.sparkSession, f"{out}/listeners").agg(
            F.count(F.lit(1)).alias("total_users"),
            mean_of(F.sum("dur"), F.sum("n_dur")).alias("avg_duration"),
            F.sum("paid").cast("double").alias("paid_duration"),
        )
        publish(kpi_labels(row), out)

    return run_stream(per_user, "update", on_batch, checkpoint, **trigger)


def start_hourly_plays_by_state(listens: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Plays and minutes per (UTC hour, state); a late play updates its own hour.

    Update mode emits only the (hour, state) cells a batch changed, which are
    merged into the stored table.
    Every play counts however late, and the state keeps one row per (hour,
    state) seen.
    """
    hourly = (
        listens.where(F.col("ts").isNotNull())
        .groupBy(utc_hour_start(timestamp_to_ms("ts")).alias("window_start"), "state")
        .agg(F.count(F.lit(1)).alias("plays"), sum_seconds("duration").alias("seconds"))
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        upsert(
            batch.select("window_start", "state", "plays", minutes_of(F.col("seconds")).alias("minutes")),
            out, ["window_start", "state"], F.trunc(utc_date(timestamp_to_ms("window_start")), "month"),
        )

    return run_stream(hourly, "update", on_batch, checkpoint, **trigger)


def start_paid_users_upsert(listens: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Per listener: first and last play, plays, whether and since when they paid.

    The per-listener aggregate is streaming state; each batch emits the
    listeners it changed, merged by ``userId`` into the stored table, which
    holds one row per listener.  NULL listeners are left out.
    """
    per_user = (
        listens.where(F.col("userId").isNotNull())
        .groupBy("userId")
        .agg(
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            F.count(F.lit(1)).alias("plays"),
            F.max(is_paid()).alias("ever_paid"),
            F.min(F.when(is_paid(), F.col("ts"))).alias("first_paid"),
        )
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        upsert(
            batch.select("userId", "first_seen", "last_seen", "plays",
                         F.coalesce(F.col("ever_paid"), F.lit(False)).alias("ever_paid"), "first_paid"),
            out, ["userId"],
        )

    return run_stream(per_user, "update", on_batch, checkpoint, **trigger)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The current result of a live panel; complete at any time."""
    return read_published(spark, path)


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a live table by listener or by hour; complete at any time."""
    return read_merged(spark, path)


# ------------------------------------------------------------------------
# Reference SQL (DuckDB) for the final state of the keyed streams, over all
# plays.  The snapshot streams equal their batch panels' statements.

_W = "WITH " + LISTENS_CTE_SQL
_MINUTES = "CAST(sum(CAST(duration AS DECIMAL(18,5))) AS DOUBLE) / 60.0"

MONTHLY_LISTENING_STREAM_SQL = f"""{_W}
SELECT year, month, subscription, count(*) AS plays, {_MINUTES} AS total_duration
FROM listens GROUP BY year, month, subscription"""

HOURLY_PLAYS_BY_STATE_SQL = f"""{_W}
SELECT date_trunc('hour', ts) AS window_start, state, count(*) AS plays, {_MINUTES} AS minutes
FROM listens WHERE ts IS NOT NULL GROUP BY ALL"""

PAID_USERS_UPSERT_SQL = f"""{_W}
SELECT userId, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS plays,
       coalesce(bool_or(subscription = 'paid'), false) AS ever_paid,
       min(ts) FILTER (WHERE subscription = 'paid') AS first_paid
FROM listens WHERE userId IS NOT NULL GROUP BY userId"""
