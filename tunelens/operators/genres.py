"""Which music genres are played where, from plays and the artists' genre labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelens.operators.deep_dive import month_label
from tunelens.operators.scope import with_scopes


def genre_popularity_by_scope(listens: DataFrame, genres: DataFrame) -> DataFrame:
    """Genres by plays for the nation and every state, each with its leading artist.

    ``scope, genre, rank, plays, listeners, share, top_artist``. ``genres``
    has one row per ``artist`` with an array of labels. A play counts once
    under each of its artist's genres, and under NULL if there is none, which
    has no rank. Plays are combined per state, artist and listener first.
    """
    plays = listens.groupBy("state", "artist", "userId").agg(F.count(F.lit(1)).alias("plays"))
    labels = genres.select("artist", F.array_compact(F.array_distinct("genres")).alias("labels"))
    labelled = plays.join(labels, "artist", "left").select("state", "artist", "userId", "plays", F.explode_outer("labels").alias("genre"))
    total = {"plays": F.sum("plays").cast("long")}
    artists = with_scopes(labelled, ["genre", "artist"], total).select(
        "scope", "genre", "plays", F.struct((-F.col("plays")).alias("less"), "artist").alias("top"), F.lit(0).alias("listener"),
    )
    listeners = with_scopes(labelled.where(F.col("userId").isNotNull()), ["genre", "userId"], total).select(
        "scope", "genre", F.lit(0).cast("long").alias("plays"), F.lit(None).cast(artists.schema["top"].dataType).alias("top"), F.lit(1).alias("listener"),
    )
    found = artists.unionByName(listeners).groupBy("scope", "genre").agg(
        F.sum("plays").alias("plays"), F.sum("listener").alias("listeners"), F.min("top").alias("top"),
    )
    order = Window.partitionBy("scope", F.col("genre").isNull()).orderBy(F.desc("plays"))
    scopes = with_scopes(plays, [], {"all_plays": F.sum("plays")})
    return found.withColumn("place", F.rank().over(order)).join(scopes, "scope").select(
        "scope", "genre", F.when(F.col("genre").isNotNull(), F.col("place")).alias("rank"), "plays", "listeners",
        (F.col("plays") / F.col("all_plays")).alias("share"), F.col("top.artist").alias("top_artist"),
    )


def catalogue_labels(genres: DataFrame) -> DataFrame:
    """``artist, genre`` for each distinct label in the catalogue that is neither NULL nor empty."""
    return genres.select("artist", F.explode(F.array_distinct("genres")).alias("genre")).where(F.col("genre") != "")


def _comparable(text: Column | str) -> Column:
    return F.translate(F.lower(text), "-", " ")


#: Where a run of letters and digits begins or ends.
_EDGES = r"(?<![\p{L}\p{N}])(?=[\p{L}\p{N}])|(?<=[\p{L}\p{N}])(?![\p{L}\p{N}])"


def _runs(text: Column | str) -> Column:
    """The words of a text and what stands between them, in order."""
    return F.array_remove(F.split(text, _EDGES), "")


def genres_in_replies(replies: DataFrame, labels: DataFrame) -> DataFrame:
    """``artist, genre`` for each of the ``labels`` (``genre``) that a language model's free-text ``reply`` names.

    Case doesn't matter, and a hyphen equals a space. A label counts only as
    whole words, and not inside a longer label: "Indie-Rock" names "indie rock",
    not "rock". Every phrase of a reply that is as short as labels are is looked
    up by equality, so replies and labels are never paired.
    """
    wanted = labels.select("genre", _comparable("genre").alias("phrase")).distinct()
    longest = wanted.agg(F.max(F.size(_runs("phrase")))).first()[0] or 0
    parts = replies.select("artist", _runs(_comparable("reply")).alias("parts")).distinct()
    phrases = (
        parts.select("artist", F.posexplode(F.sequence(F.lit(1), F.size("parts"))).alias("begin", "_"), "parts")
        .select("artist", "begin", "parts", F.explode(F.sequence(F.lit(1), F.lit(max(longest, 1)))).alias("size"))
        .where(F.col("begin") + F.col("size") <= F.size("parts"))
        .select("artist", "begin", (F.col("begin") + F.col("size")).alias("end"), F.array_join(F.slice("parts", F.col("begin") + 1, F.col("size")), "").alias("phrase"))
    )
    found = phrases.join(wanted, "phrase").groupBy("artist").agg(F.collect_set(F.struct("begin", "end", "genre")).alias("places"))
    whole = F.filter("places", lambda x: ~F.exists("places", lambda y: (
        (y["begin"] <= x["begin"]) & (x["end"] <= y["end"]) & (y["end"] - y["begin"] > x["end"] - x["begin"])
    )))
    return found.select("artist", F.inline(whole)).select("artist", "genre").distinct()


def reply_agreement(genres: DataFrame, replies: DataFrame) -> DataFrame:
    """How well replies agree with the catalogue: ``genre, catalogue_artists, model_artists, both, precision, recall``.

    Only artists with labels and a reply count. Every label of the catalogue has a row.
    """
    labels = catalogue_labels(genres)
    replies = replies.where(F.col("reply").isNotNull()).join(labels.select("artist").distinct(), "artist", "left_semi")
    known = labels.join(replies.select("artist").distinct(), "artist", "left_semi").select("artist", "genre", F.lit(1).alias("known"), F.lit(0).alias("named"))
    named = genres_in_replies(replies, labels.select("genre")).select("artist", "genre", F.lit(0).alias("known"), F.lit(1).alias("named"))
    every = labels.select(F.lit(None).cast("string").alias("artist"), "genre", F.lit(0).alias("known"), F.lit(0).alias("named")).distinct()
    per_artist = known.unionByName(named).unionByName(every).groupBy("artist", "genre").agg(F.max("known").alias("known"), F.max("named").alias("named"))
    counts = per_artist.groupBy("genre").agg(
        F.sum("known").alias("catalogue_artists"), F.sum("named").alias("model_artists"), F.sum(F.col("known") * F.col("named")).alias("both"),
    )
    return counts.withColumns({
        "precision": F.try_divide(F.col("both"), F.col("model_artists")), "recall": F.try_divide(F.col("both"), F.col("catalogue_artists")),
    })


def genre_monthly_trend(listens: DataFrame, labels: DataFrame) -> DataFrame:
    """``year, month, genre, plays, listeners`` of timed plays, by ``labels`` (``artist, genre``); NULL for artists without any.

    A play counts once under each of its artist's genres. Plays get their genres
    first, since a listener has far fewer genres than artists.
    """
    plays = listens.where(F.col("ts").isNotNull()).select("year", "month", "artist", "userId")
    per_listener = plays.join(labels, "artist", "left").groupBy("year", "month", "genre", "userId").agg(F.count(F.lit(1)).alias("plays"))
    return per_listener.groupBy("year", "month", "genre").agg(F.sum("plays").alias("plays"), F.count("userId").alias("listeners"))


#: Panels of the genre filter: the column of their items, and how many rank (None: all).
FILTER_PANELS = {"artists": ("artist", 10), "songs": ("song", 5), "states": ("state", None), "tiers": ("subscription", None), "months": ("month_label", None)}


def genre_filter_panels(listens: DataFrame, genres: DataFrame) -> DataFrame:
    """Every genre's leading artists and songs, states, tiers and months: ``genre, panel, rank, item, plays, listeners, share``.

    A play counts once under each of its artist's genres, and under NULL if
    there is none. ``share``, of states, tiers and months, is the genre's part
    of all plays with that item. Items rank by plays, months by the calendar.
    Plays get their genres first and are then combined per listener and item in
    one step, since a listener has far fewer genres than artists.
    """
    items = [column for column, _ in FILTER_PANELS.values()]
    panel = F.coalesce(*[F.when(F.col(f"not_{c}") == 0, F.lit(name)) for name, (c, _) in FILTER_PANELS.items()])

    def counted(plays: DataFrame, columns: list[str], *by: str) -> DataFrame:
        found = plays.groupingSets([[*by, c] for c in columns], *by, *columns).agg(
            F.count(F.lit(1)).alias("plays"), *[F.grouping(c).alias(f"not_{c}") for c in columns],
        )
        return found.withColumns({f"not_{c}": F.lit(1) for c in items if c not in columns}).select(
            *by, panel.alias("panel"), F.coalesce(*columns).alias("item"), "plays",
        )

    plays = listens.withColumn("month_label", month_label())
    labels = genres.select("artist", F.array_compact(F.array_distinct("genres")).alias("labels"))
    labelled = plays.join(labels, "artist", "left").select(*items, "userId", F.explode_outer("labels").alias("genre"))
    found = counted(labelled, items, "genre", "userId").groupBy("genre", "panel", "item").agg(
        F.sum("plays").alias("plays"), F.count("userId").alias("listeners"),
    )
    order = Window.partitionBy("genre", "panel").orderBy(F.when(F.col("panel") != "months", -F.col("plays")), F.asc_nulls_first("item"))
    limits = F.coalesce(*[F.when(F.col("panel") == name, F.lit(n)) for name, (_, n) in FILTER_PANELS.items() if n], F.lit(2**31 - 1))
    totals = counted(plays, ["state", "subscription", "month_label"]).select("panel", F.col("item").alias("of"), F.col("plays").alias("all_plays"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limits)
    return ranked.join(totals.withColumnRenamed("panel", "in"), (F.col("panel") == F.col("in")) & F.col("item").eqNullSafe(F.col("of")), "left").select(
        "genre", "panel", "rank", "item", "plays", "listeners", (F.col("plays") / F.col("all_plays")).alias("share"),
    )
