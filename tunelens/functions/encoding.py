"""Native Spark expressions that undo UTF-8 text misread as Latin-1.

A text that went through UTF-8 -> bytes -> Latin-1 once looks like ``CafÃ©``.
Peeling one layer means: take the code points as bytes (possible only when all
of them are at most U+00FF) and decode those bytes as UTF-8.

Everything here is a plain Column expression, so the repair stays inside
whole-stage codegen and Catalyst can prune and push around it; no Python runs
per row.  Spark 4 raises on ``encode`` of a character beyond Latin-1 and on
``decode`` of invalid UTF-8, so every ``encode`` sits behind a guard and the
decoding uses ``try_validate_utf8`` / ``make_valid_utf8``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches any character outside Latin-1 (code point above U+00FF).
_BEYOND_LATIN1 = r"[^\x00-\xFF]"


def _is_ascii(c: Column) -> Column:
    # One byte per character in UTF-8 means every character is ASCII.
    return F.octet_length(c) == F.char_length(c)


def _fits_latin1(c: Column) -> Column:
    return ~c.rlike(_BEYOND_LATIN1)


def _latin1_bytes_as_text(c: Column) -> Column:
    # The code points as bytes, reinterpreted unchecked as a UTF-8 string.
    return F.encode(c, "ISO-8859-1").cast("string")


def peel_layer(c: Column) -> Column:
    """One strict repair layer: the decoded text, or NULL where it fails.

    Fails (NULL) when a character is beyond U+00FF or the bytes are not
    valid UTF-8.  ASCII text decodes to itself.
    """
    return (
        F.when(_is_ascii(c), c)
        .when(_fits_latin1(c), F.try_validate_utf8(_latin1_bytes_as_text(c)))
    )


def repair_text(c: Column | str) -> Column:
    """Default repair: peel up to two layers, keeping the last that succeeds.

    NULL stays NULL; text where the first layer fails is returned unchanged.
    """
    c = F.col(c) if isinstance(c, str) else c
    once = peel_layer(c)
    twice = peel_layer(once)
    return (
        F.when(_is_ascii(c), c)
        .when(once.isNull(), c)
        .otherwise(F.coalesce(twice, once))
    )


def spellings_of(text: str) -> list[str]:
    """Every raw text that ``repair_text`` can turn into ``text``: itself, or itself misread once or twice."""
    once = text.encode().decode("latin-1")
    return list(dict.fromkeys([text, once, once.encode().decode("latin-1")]))


def _lossy_layer(c: Column) -> Column:
    # Decode with each invalid byte run replaced by U+FFFD, as a permissive
    # single-machine decoder does.
    return F.make_valid_utf8(_latin1_bytes_as_text(c))


def repair_text_legacy(c: Column | str) -> Column:
    """The legacy repair, faults included, so figures match earlier reports.

    It decodes with replacement characters and only checks for ``?``, so a
    single layer such as ``CafÃ©`` becomes ``Caf`` + U+FFFD, and text that
    contains ``?`` is never repaired.
    """
    c = F.col(c) if isinstance(c, str) else c
    d1 = _lossy_layer(c)
    d2 = _lossy_layer(d1)
    return (
        F.when(c.isNull(), c)
        .when(_is_ascii(c), c)
        .when(~_fits_latin1(c), c)
        .when((d1 == c) | d1.contains("?"), c)
        .when(~_fits_latin1(d1), c)
        .when((d2 != d1) & ~d2.contains("?"), d2)
        .otherwise(d1)
    )


def repair(c: Column | str, mode: str = "default") -> Column:
    """Repair expression for ``mode`` 'default' or 'legacy'."""
    if mode == "default":
        return repair_text(c)
    if mode == "legacy":
        return repair_text_legacy(c)
    raise ValueError(f"unknown repair mode: {mode!r}")


def repair_columns(df: DataFrame, columns: list[str], mode: str = "default") -> DataFrame:
    """``df`` with the text ``columns`` repaired in place, column order kept.

    The first layer is computed in its own projection and the rest of the
    repair refers to it by name.  Catalyst keeps the two projections apart
    rather than copy the first layer into every place that uses it, so each
    layer is decoded once per row.
    """
    if mode not in ("default", "legacy"):
        raise ValueError(f"unknown repair mode: {mode!r}")
    first = {
        f"_{c}_layer1": peel_layer(F.col(c)) if mode == "default"
        else F.when(_fits_latin1(F.col(c)), _lossy_layer(F.col(c)))
        for c in columns
    }
    staged = df.withColumns(first)
    finished = {}
    for c in columns:
        raw, once = F.col(c), F.col(f"_{c}_layer1")
        if mode == "default":
            finished[c] = F.when(_is_ascii(raw), raw).when(once.isNull(), raw).otherwise(
                F.coalesce(peel_layer(once), once))
        else:
            twice = _lossy_layer(once)
            finished[c] = (
                F.when(raw.isNull(), raw)
                .when(_is_ascii(raw), raw)
                .when(~_fits_latin1(raw), raw)
                .when((once == raw) | once.contains("?"), raw)
                .when(~_fits_latin1(once), raw)
                .when((twice != once) & ~twice.contains("?"), twice)
                .otherwise(once)
            )
    return staged.withColumns(finished).drop(*first)
