"""Damaged artist spellings tied to the catalogue's correct names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The characters of Windows-1252 for bytes 80 to 9F (hexadecimal), and the five bytes that have none.
WINDOWS_1252 = "€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ"
NO_CHARACTER = "\x81\x8d\x8f\x90\x9d"
_C1 = "".join(chr(x) for x in range(0x80, 0xA0) if chr(x) not in NO_CHARACTER)


def misread(text: Column) -> Column:
    """What a text becomes when its UTF-8 bytes are taken for ISO-8859-1, or for Windows-1252, characters: an array."""
    latin = F.decode(F.encode(text, "UTF-8"), "ISO-8859-1")
    windows = F.when(~latin.rlike(f"[{NO_CHARACTER}]"), F.translate(latin, _C1, WINDOWS_1252))
    return F.array_compact(F.array(latin, windows))


def single_spaced(text: Column) -> Column:
    """``text`` without spaces at its ends, and with single ones inside."""
    return F.trim(F.regexp_replace(text, " +", " "))


def match_catalogue(names: DataFrame, catalogue: DataFrame, most: int = 3) -> DataFrame:
    """For each distinct raw artist value the correct name it stands for.

    ``raw, artist, misreadings, plays``. A value matches a name if it equals the
    name after up to ``most`` misreadings, each of either kind; spaces at the
    ends and doubled ones don't count. The fewest misreadings win, then the
    first name by code point; without a match both are NULL. Instead of
    comparing all pairs, the catalogue's names are misread in every way, and
    joined by equality.
    """
    raw = names.where(F.col("artist").isNotNull()).groupBy(F.col("artist").alias("raw")).agg(F.count(F.lit(1)).alias("plays"))
    spelled = catalogue.where(F.col("artist").isNotNull()).select("artist", F.lit(0).alias("misreadings"), F.col("artist").alias("spelling"))
    forms = spelled
    for _ in range(most):
        spelled = spelled.select("artist", (F.col("misreadings") + 1).alias("misreadings"), F.explode(misread(F.col("spelling"))).alias("spelling")).distinct()
        forms = forms.unionByName(spelled)
    best = forms.groupBy(single_spaced(F.col("spelling")).alias("key")).agg(F.min(F.struct("misreadings", "artist")).alias("best"))
    return raw.withColumn("key", single_spaced(F.col("raw"))).join(best, "key", "left").select(
        "raw", F.col("best.artist").alias("artist"), F.col("best.misreadings").alias("misreadings"), "plays",
    )
