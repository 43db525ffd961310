"""Scopes: the whole nation or one state, as the dashboard's map selects them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.schema import NATIONWIDE


def in_scope(listens: DataFrame, state: str | None) -> DataFrame:
    """Plays of one state (exact, case-sensitive match), or all plays.

    ``None`` and ``'Nationwide'`` mean no filter; plays with a NULL state then
    count.  The filter is a plain equality, so it reaches the Parquet scan.
    """
    if state is None or state == NATIONWIDE:
        return listens
    return listens.where(F.col("state") == F.lit(state))


def play_count(weight: str | None = None) -> Column:
    """Plays in a group: rows counted, or the sum of a column of counts."""
    return F.count(F.lit(1)) if weight is None else F.sum(weight).cast("long")


def with_scopes(listens: DataFrame, keys: list[str], aggs: dict[str, Column]) -> DataFrame:
    """Aggregate per (state, keys) and per keys nationwide in a single pass.

    ``aggs`` maps output names to aggregate expressions.  Returns ``scope``
    plus ``keys`` and the aggregates, where ``scope`` is
    'Nationwide' or a non-NULL state value as stored.  The grouping-sets
    aggregation reads the input once and combines map-side before the
    shuffle; ``grouping('state')`` tells the national rows from plays whose
    state is NULL, which are dropped from the per-state set.
    """
    grouped = (
        listens.groupingSets([["state", *keys], keys], "state", *keys)
        .agg(*[a.alias(name) for name, a in aggs.items()], F.grouping("state").alias("_national"))
    )
    scope = F.when(F.col("_national") == 1, F.lit(NATIONWIDE)).otherwise(F.col("state"))
    return (
        grouped.where((F.col("_national") == 1) | F.col("state").isNotNull())
        .select(scope.alias("scope"), *keys, *aggs)
    )
