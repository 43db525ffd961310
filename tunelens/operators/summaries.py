"""Small summaries of plays that answer questions about any months and states without the plays.

One row per (state, year, month) holds a Theta sketch of its listeners, a KLL
sketch of its play lengths and exact counts. Sketches of any rows can be
merged, so the table is stored once and every later question reads only it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.operators.overview import in_months
from tunelens.operators.scope import with_scopes

#: log2 of the listener ids that a Theta sketch keeps: a relative error of 0.8%.
THETA_LG = 14
#: Size of the KLL sketches: quantiles are off by about 0.3% of all ranks.
KLL_SIZE = 800


def play_summaries(listens: DataFrame) -> DataFrame:
    """``state, year, month, listeners, lengths, n_lengths`` for each state and month with plays, NULL ones too.

    ``listeners`` sketches the non-NULL ``userId`` values, ``lengths`` the
    durations that are neither NULL nor NaN; ``n_lengths`` counts those.
    """
    length = F.nanvl("duration", F.lit(None).cast("double"))
    return listens.groupBy("state", "year", "month").agg(
        F.theta_sketch_agg("userId", THETA_LG).alias("listeners"),
        F.kll_sketch_agg_double(length, KLL_SIZE).alias("lengths"),
        F.count(length).alias("n_lengths"),
    )


def shared_listeners_by_state(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """How many listeners any two states have in common from month ``first`` to ``last`` (``yyyy-mm``, both included).

    ``state_a, state_b, listeners_either, listeners_both`` for each pair of
    states with known listeners. A pair counts a listener once, in whatever
    months they played. The join pairs one row per state value.
    """
    states = (
        in_months(summaries, first, last).where(F.col("state").isNotNull())
        .groupBy("state").agg(F.theta_union_agg("listeners", THETA_LG).alias("listeners"))
        .where(F.theta_sketch_estimate("listeners") > 0)
    )
    a, b = (states.select(F.col("state").alias(f"state_{x}"), F.col("listeners").alias(x)) for x in "ab")
    return a.join(b, F.col("state_a") < F.col("state_b")).select(
        "state_a", "state_b",
        F.theta_sketch_estimate(F.theta_union("a", "b", THETA_LG)).alias("listeners_either"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("listeners_both"),
    )


def play_length_quantiles(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Median, 90th and 99th percentile of play length over a range of months, for the nation and every state.

    ``scope, plays, p50, p90, p99``: ``plays`` counts known lengths exactly;
    without any, the quantiles are NULL.
    """
    merged = with_scopes(in_months(summaries, first, last), [], {
        "plays": F.sum("n_lengths"), "lengths": F.kll_merge_agg_double(F.when(F.col("n_lengths") > 0, F.col("lengths")), KLL_SIZE),
    })
    quantiles = {f"p{round(100 * q)}": F.when(F.col("plays") > 0, F.kll_sketch_get_quantile_double("lengths", F.lit(q))) for q in (0.5, 0.9, 0.99)}
    return merged.select("scope", "plays", *[q.alias(name) for name, q in quantiles.items()])
