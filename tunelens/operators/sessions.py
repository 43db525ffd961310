"""Activity sessions: a listener's plays split wherever 30 minutes pass without one.

Time is cut into slots as long as the gap. Plays of one slot always belong to
one session, so a slot needs only its first and last time and its sums. Plays
are combined into slots before the shuffle; sessions are then put together
from slots, whose number per listener is bounded by time, not by plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelens.functions.labels import minutes_of, sum_seconds
from tunelens.functions.time import timestamp_to_ms
from tunelens.operators.engagement import is_paid

SESSION_GAP_MS = 30 * 60 * 1000


def activity_slots(listens: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Plays combined per listener and slot: ``userId, slot, start_ms, end_ms, plays, seconds, paid, free``.

    Plays with a NULL listener or time are left out. ``paid`` and ``free`` say
    whether any play is recorded exactly so; ``seconds`` is NULL when no play
    has a duration.
    """
    ms = timestamp_to_ms("ts")
    return (
        listens.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
        .groupBy("userId", (ms - F.pmod(ms, F.lit(gap_ms))).alias("slot"))
        .agg(
            F.min(ms).alias("start_ms"),
            F.max(ms).alias("end_ms"),
            F.count(F.lit(1)).alias("plays"),
            sum_seconds("duration").alias("seconds"),
            F.max(F.coalesce(is_paid(), F.lit(False))).alias("paid"),
            F.max(F.coalesce(F.col("subscription") == F.lit("free"), F.lit(False))).alias("free"),
        )
    )


def merge_slots(slots: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions from slots: a slot opens one when it starts more than ``gap_ms`` after the one before ended."""
    order = Window.partitionBy("userId").orderBy("slot")
    pause = F.col("start_ms") - F.lag("end_ms").over(order)
    return (
        slots.withColumn("_opens", F.coalesce(pause > F.lit(gap_ms), F.lit(True)).cast("int"))
        .withColumn("_session", F.sum("_opens").over(order))
        .groupBy("userId", "_session")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("plays").alias("plays"),
            F.sum("seconds").alias("seconds"),
            F.max("paid").alias("paid"),
            F.max("free").alias("free"),
        )
        .drop("_session")
    )


def session_table(sessions: DataFrame) -> DataFrame:
    """``userId, session_start, session_end, plays, minutes`` of merged slots."""
    return sessions.select(
        "userId",
        F.timestamp_millis("start_ms").alias("session_start"),
        F.timestamp_millis("end_ms").alias("session_end"),
        "plays",
        minutes_of(F.col("seconds")).alias("minutes"),
    )


def listening_sessions(listens: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """``userId, session_start, session_end, plays, minutes`` per activity session.

    The recorded ``sessionId`` is not used. ``minutes`` is NULL when no play
    of the session has a duration.
    """
    return session_table(merge_slots(activity_slots(listens, gap_ms), gap_ms))


def session_length_distribution(listens: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quantiles of minutes and plays per session, for free and for paid sessions.

    ``subscription, sessions, minutes_p50, minutes_p90, minutes_p99,
    plays_p50, plays_p90, plays_p99``, always two rows. One paid play makes a
    session paid; sessions with neither tier are left out. A quantile's rank
    is off by at most ``1 / accuracy`` of the sessions.
    """
    sessions = merge_slots(activity_slots(listens)).withColumn("minutes", minutes_of(F.col("seconds")))
    tiers = {"free": F.col("free") & ~F.col("paid"), "paid": F.col("paid")}
    points = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    found = sessions.agg(
        *[F.count(F.when(own, 1)).alias(f"{tier}_sessions") for tier, own in tiers.items()],
        *[F.percentile_approx(F.when(own, F.col(c)), list(points.values()), accuracy).alias(f"{tier}_{c}")
          for tier, own in tiers.items() for c in ("minutes", "plays")],
    )
    rows = [
        F.struct(F.lit(tier).alias("subscription"), F.col(f"{tier}_sessions").alias("sessions"),
                 *[F.col(f"{tier}_{c}")[k].alias(f"{c}_{name}") for c in ("minutes", "plays") for k, name in enumerate(points)])
        for tier in tiers
    ]
    return found.select(F.inline(F.array(*rows)))
