"""Chat training texts from multi-party dialogues, one for each participant's point of view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>\n"
#: Roles that give instructions instead of taking part.
_STAGE = ("system",)


def _plain(text: Column) -> Column:
    """``text`` in which no mark of the chat format is left, so that a message cannot open or close turns."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<$1>")


def _rendered(message: Column, speaker: Column) -> Column:
    """The message's header and body as ``speaker`` sees it, and whether it is to be learned."""
    own = message["role"].eqNullSafe(speaker)
    role = (
        F.when(own, F.lit("assistant"))
        .when(message["role"].isin(*_STAGE), message["role"])
        .otherwise(F.concat(F.lit("user name="), F.coalesce(F.regexp_replace(_plain(message["role"]), r"\s+", " "), F.lit("unknown"))))
    )
    return F.struct(
        F.concat(F.lit(_OPEN), role, F.lit("\n")).alias("header"),
        F.concat(F.coalesce(_plain(message["text"]), F.lit("")), F.lit(_CLOSE)).alias("body"),
        own.alias("own"),
    )


def _learned_spans(lines: Column) -> Column:
    """Start and end of every own message body in the joined text, in characters."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, line: Column) -> Column:
        begin = state["at"] + F.length(line["header"])
        end = begin + F.length(line["body"])
        span = F.struct(begin.alias("start"), end.alias("end"))
        spans = F.when(line["own"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(lines, start, step, lambda state: state["spans"])


def speaker_views(turns: DataFrame, part_turns: int = 128) -> DataFrame:
    """Each dialogue rendered once for every participant, who becomes the assistant.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` (the speaker's name) and
    ``text``. In a participant's view their messages are the assistant's,
    those of others come from users with their names, and system messages
    stay. Returns ``conv_id``, ``speaker``, ``part``, ``n_messages``, ``text``
    and ``learned``: the character spans (end exclusive) of the assistant's
    messages with their end marks, the only ones a model should learn.

    A dialogue is cut after every ``part_turns`` turn numbers, so its length
    does not bound what fits in memory. Every participant sees every part.
    Parts after the one with the first system message begin with that message
    again, so that each part has its instructions; it isn't counted there.
    Marks of the chat format inside messages and names lose their bars.

    Repeated rows count once. Equal turns are ordered by speaker and text.
    A null speaker is a user named unknown and has no view; a null text is
    empty. Messages without a turn number have no place in the dialogue: they
    are kept in parts below zero. Dialogues of system messages only have no
    participant and so no rows. Other columns are ignored.
    """
    unplaced = -1 - F.pmod(F.xxhash64("role", "text"), F.lit(1024))
    messages = turns.select("conv_id", "turn", "role", "text").withColumn(
        "part", F.coalesce(F.floor(F.col("turn") / part_turns), unplaced).cast("int"),
    )
    parts = messages.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("messages"),
    )
    opening = messages.filter(F.col("role").isin(*_STAGE) & F.col("turn").isNotNull()).groupBy(F.col("conv_id").alias("opened")).agg(
        F.min(F.struct(F.col("turn"), F.lit(_STAGE[0]).alias("role"), "text", "part")).alias("opening"),
    )
    speakers = (
        messages.filter(F.col("role").isNotNull() & ~F.col("role").isin(*_STAGE))
        .select(F.col("conv_id").alias("of_conv"), F.col("role").alias("speaker")).distinct()
    )
    said_before = F.col("opening.part") < F.col("part")
    again = F.when(said_before, F.array(F.struct("opening.turn", "opening.role", "opening.text"))).otherwise(F.slice("messages", 1, 0))
    lines = F.transform(F.concat(again, "messages"), lambda m: _rendered(m, F.col("speaker")))
    return (
        parts.join(opening, F.col("conv_id").eqNullSafe(F.col("opened")), "left").join(speakers, F.col("conv_id").eqNullSafe(F.col("of_conv")))
        .withColumn("lines", lines)
        .select(
            "conv_id", "speaker", "part", F.size("messages").alias("n_messages"),
            F.array_join(F.transform("lines", lambda x: F.concat(x["header"], x["body"])), "").alias("text"),
            _learned_spans(F.col("lines")).alias("learned"),
        )
    )


def conversation_views(spark: SparkSession, root: str) -> DataFrame:
    """Every participant's view of all ``conversations``."""
    return speaker_views(spark.read.parquet(f"{root}/conversations.parquet"))
