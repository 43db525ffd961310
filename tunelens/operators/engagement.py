"""Headline figures, paid listeners, the ever-paid relabel, monthly minutes and tier shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelens.functions.labels import exact_duration, mean_of, minutes_of, percent_label, rounded_label, sum_seconds
from tunelens.operators.scope import in_scope, play_count, with_scopes
from tunelens.schema import NATIONWIDE

PAID = "paid"


def is_paid(c: Column | str = "subscription") -> Column:
    """Recorded exactly as 'paid' (no trimming or case folding)."""
    c = F.col(c) if isinstance(c, str) else c
    return c == F.lit(PAID)


# ---------------------------------------------------------------- KPIs


def _users_with_null(distinct_users: Column, any_null_user: Column) -> Column:
    # A NULL userId counts as one more listener.
    return (distinct_users + F.coalesce(any_null_user, F.lit(0))).cast("long")


def kpi_labels(df: DataFrame) -> DataFrame:
    """Adds ``users_label``, ``avg_label`` and ``paid_label`` to KPI rows."""
    return df.withColumns(
        {
            "users_label": rounded_label(F.col("total_users"), 1000, "k+"),
            "avg_label": rounded_label(F.col("avg_duration"), 60, " MIN"),
            "paid_label": rounded_label(F.col("paid_duration"), 3_600_000, "k+ H"),
        }
    )


def _kpi_aggs(partials: bool = False) -> dict[str, Column]:
    if partials:
        return {
            "n_durations": F.sum("n_dur"),
            "sum_duration": F.sum("seconds"),
            "paid_sum": F.sum(F.when(is_paid(), F.col("seconds"))),
        }
    return {
        "n_durations": F.count("duration"),
        "sum_duration": sum_seconds("duration"),
        "paid_sum": F.sum(F.when(is_paid(), exact_duration())),
    }


def play_partials(listens: DataFrame) -> DataFrame:
    """Plays combined per (userId, year, month, month_name, state, subscription).

    ``plays``, ``seconds`` (exact sum of durations) and ``n_dur`` (plays with
    a duration).  Monthly minutes, tier shares and headline figures can all
    be computed from this table, which is far smaller than the plays.
    """
    return listens.groupBy("userId", "year", "month", "month_name", "state", "subscription").agg(
        F.count(F.lit(1)).alias("plays"),
        sum_seconds("duration").alias("seconds"),
        F.count("duration").alias("n_dur"),
    )


def listening_kpis(listens: DataFrame) -> DataFrame:
    """One row over all plays: listeners, mean play length, paid seconds, labels.

    Users are de-duplicated in a first aggregation by ``userId`` that also
    carries the per-user sums, so the whole job is two hash aggregations and
    one small shuffle, with no distinct-aggregate expansion.
    """
    per_user = listens.groupBy("userId").agg(*[a.alias(k) for k, a in _kpi_aggs().items()])
    totals = per_user.agg(
        F.count("userId").alias("distinct_users"),
        F.max(F.col("userId").isNull().cast("int")).alias("null_user"),
        F.sum("n_durations").alias("n_durations"),
        F.sum("sum_duration").alias("sum_duration"),
        F.sum("paid_sum").alias("paid_sum"),
    )
    out = totals.select(
        _users_with_null(F.col("distinct_users"), F.col("null_user")).alias("total_users"),
        mean_of(F.col("sum_duration"), F.col("n_durations")).alias("avg_duration"),
        F.col("paid_sum").cast("double").alias("paid_duration"),
    )
    return kpi_labels(out)


def listening_kpis_by_state(listens: DataFrame, partials: bool = False) -> DataFrame:
    """The headline figures per state and for the nation, in one job.

    ``scope, total_users, avg_duration, paid_duration``.  A user who moved
    counts in each state.  Per-(scope, user) partial sums come from one
    grouping-sets pass; the second aggregation counts users per scope.
    ``partials`` says the input is ``play_partials`` output.
    """
    if not partials:
        listens = listens.groupBy("state", "userId", "subscription").agg(
            sum_seconds("duration").alias("seconds"), F.count("duration").alias("n_dur"))
    per_user = with_scopes(listens, ["userId"], _kpi_aggs(partials=True))
    return per_user.groupBy("scope").agg(
        _users_with_null(F.count("userId"), F.max(F.col("userId").isNull().cast("int"))).alias("total_users"),
        mean_of(F.sum("sum_duration"), F.sum("n_durations")).alias("avg_duration"),
        F.sum("paid_sum").cast("double").alias("paid_duration"),
    )


# ---------------------------------------------------------- ever paid


def paid_users(listens: DataFrame) -> DataFrame:
    """Distinct non-NULL ``userId`` with at least one play recorded 'paid'."""
    return listens.where(is_paid() & F.col("userId").isNotNull()).select("userId").distinct()


def relabel_ever_paid(listens: DataFrame) -> DataFrame:
    """Every play of a listener who ever paid becomes 'paid'; others keep their tier.

    Written as a left join to the paid-user set, never as a collected list.
    Adaptive execution broadcasts the set when its measured size is under the
    broadcast threshold and otherwise runs a shuffled join, splitting a hot
    listener's partition with its skew-join handling.
    """
    marked = paid_users(listens).withColumn("_ever_paid", F.lit(True))
    joined = listens.join(marked, on="userId", how="left")
    return joined.select(
        *[
            F.when(F.col("_ever_paid"), F.lit(PAID)).otherwise(F.col("subscription")).alias(c)
            if c == "subscription" else F.col(c)
            for c in listens.columns
        ]
    )


def _relabelled_partials(listens: DataFrame, keys: list[str], aggs: dict[str, Column]) -> DataFrame:
    """Partial aggregates per (userId, keys, subscription), relabelled per user.

    Plays are first combined per user and key (map-side), then a window over
    ``userId`` on those small partials tells whether the user ever paid.  The
    raw plays are never shuffled by user, so a listener with a huge share of
    plays costs only a handful of partial rows.
    """
    partial = listens.groupBy("userId", *keys, "subscription").agg(
        *[a.alias(k) for k, a in aggs.items()],
        F.max(is_paid().cast("int")).alias("_paid_here"),
    )
    ever = F.max("_paid_here").over(Window.partitionBy("userId"))
    relabelled = F.when(F.col("userId").isNotNull() & (ever == 1), F.lit(PAID)).otherwise(F.col("subscription"))
    return partial.withColumn("subscription", relabelled)


def monthly_listening(listens: DataFrame, state: str | None = None) -> DataFrame:
    """Minutes per (year, month, month_name, subscription) after the ever-paid relabel.

    The relabel looks at all plays in every state first; the state filter
    comes after it, so a play in another state still makes a user paid here.
    ``total_duration`` is in minutes.
    """
    keys = ["year", "month", "month_name"]
    scoped_keys = keys if state is None or state == NATIONWIDE else [*keys, "state"]
    partial = _relabelled_partials(listens, scoped_keys, {"s": sum_seconds("duration")})
    partial = in_scope(partial, state)
    return (
        partial.groupBy(*keys, "subscription")
        .agg(minutes_of(F.sum("s")).alias("total_duration"))
        .orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"), F.asc_nulls_first("subscription"))
    )


def monthly_listening_by_scope(listens: DataFrame, partials: bool = False) -> DataFrame:
    """Relabelled monthly minutes for the nation and each non-NULL state, one job.

    ``partials`` says the input is ``play_partials`` output.
    """
    keys = ["year", "month", "month_name"]
    seconds = F.sum("seconds") if partials else sum_seconds("duration")
    partial = _relabelled_partials(listens, [*keys, "state"], {"s": seconds})
    return with_scopes(
        partial, [*keys, "subscription"], {"total_duration": minutes_of(F.sum("s"))}
    ).select("scope", *keys, "subscription", "total_duration")


def relabel_impact_by_state(listens: DataFrame) -> DataFrame:
    """Per state (NULL a group): plays, recorded and relabelled paid plays, and changes."""
    partial = _relabelled_partials(
        listens, ["state"],
        {"plays": F.count(F.lit(1)), "recorded_paid": F.count(F.when(is_paid(), 1))},
    )
    now_paid = is_paid()
    return partial.groupBy("state").agg(
        F.sum("plays").cast("long").alias("plays"),
        F.sum("recorded_paid").cast("long").alias("recorded_paid"),
        F.sum(F.when(now_paid, F.col("plays")).otherwise(0)).cast("long").alias("relabelled_paid"),
        F.sum(F.when(now_paid, F.col("plays") - F.col("recorded_paid")).otherwise(0)).cast("long")
        .alias("relabelled"),
    )


# -------------------------------------------------------------- shares


def with_share(counts: DataFrame, group: list[str]) -> DataFrame:
    total = F.sum("count").over(Window.partitionBy(*group)) if group else F.sum("count").over(Window.partitionBy())
    pct = (F.col("count") / total * F.lit(100)).cast("double")
    return counts.withColumn("percentage", pct).withColumn("label", percent_label(F.col("percentage")))


def subscription_share(listens: DataFrame, state: str | None = None) -> DataFrame:
    """Plays per recorded tier in scope with percentage and a one-decimal label.

    The share window runs over one row per tier value, so its single
    partition is tiny whatever the number of plays.
    """
    counts = in_scope(listens, state).groupBy("subscription").agg(F.count(F.lit(1)).alias("count"))
    return with_share(counts, []).orderBy(F.desc("count"), F.asc_nulls_first("subscription"))


def subscription_share_by_scope(listens: DataFrame, weight: str | None = None) -> DataFrame:
    """Tier shares for the nation and each non-NULL state in one job."""
    per_state = listens.groupBy("state", "subscription").agg(play_count(weight).alias("count"))
    counts = with_scopes(per_state, ["subscription"], {"count": play_count("count")})
    return with_share(counts, ["scope"]).select("scope", "subscription", "count", "percentage", "label")
