"""Activity over time: monthly listeners, the weekday-by-hour heatmap, artist trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelens.functions.labels import exact_duration, minutes_of, sum_seconds
from tunelens.functions.time import timestamp_to_ms, utc_date, utc_hour, utc_iso_weekday, utc_month, utc_year
from tunelens.operators.engagement import is_paid
from tunelens.operators.repeats import distinct_rows
from tunelens.operators.scope import with_scopes
from tunelens.schema import PLAY_MARKS


def monthly_active_users(listens: DataFrame) -> DataFrame:
    """Per UTC calendar month: ``year, month, listeners, paid_listeners, plays``.

    Plays are combined per (month, user) first, so the distinct counts are
    plain counts over a pre-aggregated table and a heavy listener adds one
    row per month, not one per play.
    """
    per_user = (
        listens.where(F.col("ts").isNotNull())
        .groupBy("year", "month", "userId")
        .agg(F.count(F.lit(1)).alias("plays"), F.max(is_paid().cast("int")).alias("paid"))
    )
    return (
        per_user.groupBy("year", "month")
        .agg(
            F.count("userId").alias("listeners"),
            F.count(F.when((F.col("paid") == 1) & F.col("userId").isNotNull(), 1)).alias("paid_listeners"),
            F.sum("plays").cast("long").alias("plays"),
        )
        .orderBy("year", "month")
    )


def listening_heatmap(listens: DataFrame) -> DataFrame:
    """Plays and minutes per (ISO weekday, UTC hour): ``day_of_week, hour, plays, minutes``."""
    ms = timestamp_to_ms("ts")
    return (
        listens.where(F.col("ts").isNotNull())
        .groupBy(utc_iso_weekday(ms).alias("day_of_week"), utc_hour(ms).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            minutes_of(sum_seconds("duration")).alias("minutes"),
        )
        .orderBy("day_of_week", "hour")
    )


def listening_heatmap_by_scope(listens: DataFrame) -> DataFrame:
    """The heatmap of the nation and of every state: ``scope, day_of_week, hour, plays, minutes``.

    Plays are combined per state and cell first; the nation's cells are sums of those.
    """
    ms = timestamp_to_ms("ts")
    cells = (
        listens.where(F.col("ts").isNotNull())
        .groupBy("state", utc_iso_weekday(ms).alias("day_of_week"), utc_hour(ms).alias("hour"))
        .agg(F.count(F.lit(1)).alias("plays"), sum_seconds("duration").alias("seconds"))
    )
    return with_scopes(cells, ["day_of_week", "hour"],
                       {"plays": F.sum("plays").cast("long"), "minutes": minutes_of(F.sum("seconds"))})


def listener_retention(listens: DataFrame, months: int = 3) -> DataFrame:
    """Share of each registration month's listeners who play 1, 2, ... ``months`` months later.

    ``registration_year, registration_month, listeners, share_1, ...``.  A
    listener's earliest registration counts.  A share is NULL where no play at
    all was recorded in that later month.  Each listener is one row holding
    the months they played in, so heavy listeners add no more than others.
    """
    played = F.when(F.col("ts").isNotNull(), F.col("year") * 12 + F.col("month") - 1)
    recorded = listens.select(F.collect_set(played)).scalar()
    listeners = (
        listens.where(F.col("userId").isNotNull()).groupBy("userId")
        .agg(F.min("registration").alias("registration"), F.collect_set(played).alias("active"))
        .withColumn("joined", utc_year("registration") * 12 + utc_month("registration") - 1)
        .where(F.col("joined").isNotNull())
    )
    shares = [
        F.when(F.array_contains(recorded, F.col("joined") + k), F.col(f"share_{k}")).alias(f"share_{k}") for k in range(1, months + 1)
    ]
    return (
        listeners.groupBy("joined").agg(
            F.count(F.lit(1)).alias("listeners"),
            *[F.avg(F.array_contains("active", F.col("joined") + k).cast("double")).alias(f"share_{k}") for k in range(1, months + 1)],
        )
        .select(F.floor(F.col("joined") / 12).cast("int").alias("registration_year"),
                (F.col("joined") % 12 + 1).cast("int").alias("registration_month"), "listeners", *shares)
    )


def artist_month_users(listens: DataFrame) -> DataFrame:
    """Plays per (artist, year, month, userId), for timed plays of named artists."""
    return (
        listens.where(F.col("ts").isNotNull() & F.col("artist").isNotNull())
        .groupBy("artist", "year", "month", "userId")
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def artist_monthly_trend(listens: DataFrame) -> DataFrame:
    """Each artist's plays, listeners and rank per month, tied artists sharing a rank.

    ``artist, year, month, plays, listeners, rank`` where rank is one plus the
    number of artists with more plays that month.  Artists are not sorted:
    a first pass counts them per number of plays, and only those counts, far
    fewer than the artists, are added up in order and joined back.
    """
    per_artist = artist_month_users(listens).groupBy("artist", "year", "month").agg(
        F.sum("plays").cast("long").alias("plays"),
        F.count("userId").alias("listeners"),
    )
    ahead = Window.partitionBy("year", "month").orderBy(F.desc("plays")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_artist.groupBy("year", "month", "plays").agg(F.count(F.lit(1)).alias("artists")).select(
        "year", "month", "plays", (F.coalesce(F.sum("artists").over(ahead), F.lit(0)) + 1).cast("int").alias("rank"),
    )
    return per_artist.join(ranks, ["year", "month", "plays"]).select("artist", "year", "month", "plays", "listeners", "rank")


def paid_conversions_by_month(listens: DataFrame) -> DataFrame:
    """Listeners whose first paid play falls in each UTC month, and how many upgraded.

    ``year, month, new_paid_listeners, upgraded_from_free``: a listener
    (non-NULL ``userId``) counts in the month of their first play recorded
    exactly 'paid'; they upgraded when they had a play recorded exactly
    'free' before it.  One aggregation per listener (map-side combined, so a
    heavy listener adds one partial row per task), then one per month.
    """
    timed = listens.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    per_user = timed.groupBy("userId").agg(
        F.min(F.when(is_paid(), F.col("ts"))).alias("first_paid"),
        F.min(F.when(F.col("subscription") == F.lit("free"), F.col("ts"))).alias("first_free"),
    )
    converted = per_user.where(F.col("first_paid").isNotNull())
    ms = timestamp_to_ms("first_paid")
    return (
        converted.groupBy(F.year(utc_date(ms)).alias("year"), F.month(utc_date(ms)).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("new_paid_listeners"),
            F.count(F.when(F.col("first_free") < F.col("first_paid"), 1)).alias("upgraded_from_free"),
        )
        .orderBy("year", "month")
    )


def listener_year_review(listens: DataFrame) -> DataFrame:
    """Each listener's year: plays, minutes, active days, favourite artist and favourite song.

    ``userId, year, plays, minutes, active_days, artists, top_artist,
    top_artist_plays, top_song`` per listener and UTC year with plays. Ties go
    to the name that comes first by code point; equal titles of different
    artists count together. Plays are counted per artist, per title and per
    day in one pass, so no task gathers a listener's plays.
    """
    played = listens.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()).select(
        "userId", "year", "artist", "song", utc_date(timestamp_to_ms("ts")).alias("day"), exact_duration().alias("seconds"),
    )
    kinds = ("artist", "song", "day")
    counted = played.groupingSets([["userId", "year", c] for c in kinds], "userId", "year", *kinds).agg(
        F.count(F.lit(1)).alias("n"), F.sum("seconds").alias("total"), *[F.grouping(c).alias(f"not_by_{c}") for c in kinds],
    )

    def by(kind: str, value: Column) -> Column:
        return F.when(F.col(f"not_by_{kind}") == 0, value)

    def favourite(kind: str) -> Column:
        return F.min(F.when(F.col(kind).isNotNull(), by(kind, F.struct((-F.col("n")).alias("less"), F.col(kind).alias("name")))))

    return counted.groupBy("userId", "year").agg(
        F.sum(by("day", F.col("n"))).alias("plays"),
        minutes_of(F.sum(by("day", F.col("total")))).alias("minutes"),
        F.count(by("day", F.lit(1))).alias("active_days"),
        F.count(by("artist", F.col("artist"))).alias("artists"),
        favourite("artist").alias("top"), favourite("song").alias("top_title"),
    ).select(
        "userId", "year", "plays", "minutes", "active_days", "artists", F.col("top.name").alias("top_artist"),
        F.coalesce(-F.col("top.less"), F.lit(0)).cast("long").alias("top_artist_plays"), F.col("top_title.name").alias("top_song"),
    )


def listener_history(listens: DataFrame) -> DataFrame:
    """Each listener's home state and tier as dated periods, to join any date to what held then.

    ``userId, period, state, subscription, valid_from, valid_to, plays``: a
    period starts with each play whose state or tier differs from the one
    before, and ends where the next begins. Plays without a listener, time or
    state, or of an odd tier, are left out. Plays are put together per listener and day
    first, so that no task sorts all plays of a busy account.
    """
    plays = listens.where(F.col("userId").isNotNull() & F.col("ts").isNotNull() & F.col("state").isNotNull() & F.col("subscription").isin("free", "paid"))
    home = ["state", "subscription"]

    def runs(rows: DataFrame, within: list[str], order: list[str], start: str) -> DataFrame:
        """Neighbouring rows with the same home, put together."""
        w = Window.partitionBy(*within).orderBy(*order)
        same = F.lag(F.struct(*home)).over(w).eqNullSafe(F.struct(*home))
        return (
            rows.withColumn("_new", (~same).cast("int")).withColumn("run", F.sum("_new").over(w))
            .groupBy(*within, "run", *home).agg(F.min(start).alias("valid_from"), F.sum("plays").alias("plays"))
        )

    counted = plays.groupBy("userId", utc_date(timestamp_to_ms("ts")).alias("day"), "ts", *home).agg(F.count(F.lit(1)).alias("plays"))
    days = runs(counted, ["userId", "day"], ["ts", *home], "ts").withColumnRenamed("run", "part")
    periods = runs(days, ["userId"], ["day", "part"], "valid_from")
    after = F.lead("valid_from").over(Window.partitionBy("userId").orderBy("run"))
    return periods.select("userId", F.col("run").cast("int").alias("period"), *home, "valid_from", after.alias("valid_to"), "plays")


def peak_concurrent_plays(listens: DataFrame) -> DataFrame:
    """Per scope and UTC day, the most plays running at one instant, and the first such instant: ``scope, day, peak, peak_at``.

    Identical rows are one play. Starts and ends are added up in order within
    each hour, and hours within each scope, so that no task sorts all plays.
    """
    timed = listens.where(F.col("ts").isNotNull() & (F.col("duration") > 0) & (F.col("duration") <= 86_400))
    timed = distinct_rows(timed, PLAY_MARKS, keep=["state", "ts", "duration"])
    begin, day = F.unix_micros("ts"), 86_400 * 10**6
    end = begin + F.round(F.col("duration") * 10**6).cast("long")
    midnight = (F.floor((end - 1) / day) * day).cast("long")
    # A play that runs past midnight is looked at then too, without changing the count.
    marks = F.array(F.struct(begin.alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change")),
                    F.struct(F.greatest(midnight, begin).alias("at"), F.lit(0).alias("change")))
    changes = timed.select("state", F.inline(marks)).groupBy("state", "at").agg(F.sum("change").alias("change"))
    changes = with_scopes(changes, ["at"], {"change": F.sum("change")}).withColumn("hour", F.floor(F.col("at") / (3600 * 10**6)))
    hours = changes.groupBy("scope", "hour").agg(F.sum("change").alias("total")).select(
        "scope", "hour", F.coalesce(F.sum("total").over(Window.partitionBy("scope").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
    )
    running = F.sum("change").over(Window.partitionBy("scope", "hour").orderBy("at")) + F.col("before")
    levels = changes.join(hours, ["scope", "hour"]).select("scope", "at", running.alias("level"))
    best = levels.groupBy("scope", F.date_from_unix_date(F.floor(F.col("at") / day).cast("int")).alias("day")).agg(F.max(F.struct("level", -F.col("at"))).alias("best"))
    return best.where(F.col("best.level") > 0).select("scope", "day", F.col("best.level").alias("peak"), F.timestamp_micros(-F.col("best.col2")).alias("peak_at"))
