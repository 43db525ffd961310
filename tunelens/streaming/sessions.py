"""Listening sessions kept current as plays arrive, late plays included.

The stream keeps one row per listener and half hour with plays (see
``operators.sessions``), not the plays themselves. A late play changes its own
half hour only; whether it joins or merges sessions follows when the half
hours are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunelens.functions.time import utc_date
from tunelens.operators.sessions import activity_slots, merge_slots, session_table
from tunelens.streaming.panels import run_stream
from tunelens.streaming.sinks import read_merged, upsert


def start_listening_sessions(listens: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep every listener's active half hours current in the table at ``out``."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, out, ["userId", "slot"], F.trunc(utc_date("slot"), "week"))

    return run_stream(activity_slots(listens), "update", on_batch, checkpoint, **trigger)


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """The current sessions: ``userId, session_start, session_end, plays, minutes``."""
    return session_table(merge_slots(read_merged(spark, path)))
