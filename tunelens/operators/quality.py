"""Data-quality checks on raw plays and on delivered log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.operators.repeats import maybe_repeated
from tunelens.schema import RAW_COLUMNS
from tunelens.sources.events import is_blank, is_json_object

TIERS = ("free", "paid")


def validation_rules(known_state: Column) -> dict[str, Column]:
    """Rule name -> predicate that is true when a raw play breaks the rule."""
    return {
        "duration_invalid": F.col("duration").isNull() | (F.col("duration") <= 0),
        "name_missing": F.col("artist").isNull() | F.col("song").isNull(),
        "state_unknown": ~F.coalesce(known_state, F.lit(False)),
        "tier_unknown": F.col("level").isNull() | ~F.col("level").isin(*TIERS),
        "time_missing": F.col("ts").isNull(),
        "user_missing": F.col("userId").isNull(),
    }


def with_broken_rules(raw: DataFrame, states: DataFrame) -> DataFrame:
    """The raw plays plus ``rules``: names of the broken rules, ascending."""
    known = states.select("state", F.lit(True).alias("_known_state")).distinct()
    rules = validation_rules(F.col("_known_state"))
    names = sorted(rules)
    broken = F.filter(
        F.array(*[F.when(rules[n], F.lit(n)) for n in names]),
        lambda x: x.isNotNull(),
    )
    return raw.join(known, "state", "left").select(*RAW_COLUMNS, broken.alias("rules"))


def failing_plays(raw: DataFrame, states: DataFrame) -> DataFrame:
    """Plays breaking at least one rule, with the rules they break."""
    return with_broken_rules(raw, states).where(F.size("rules") > 0)


def passing_plays(raw: DataFrame, states: DataFrame) -> DataFrame:
    """Plays breaking no rule, unchanged."""
    return with_broken_rules(raw, states).where(F.size("rules") == 0).select(*RAW_COLUMNS)


def rule_counts(checked: DataFrame) -> DataFrame:
    """Failing rows per rule name: ``rule, rows``."""
    return (
        checked.select(F.explode("rules").alias("rule"))
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("rule")
    )


def exact_duplicate_plays(raw: DataFrame) -> DataFrame:
    """Groups of identical raw rows (NULL equal to NULL) seen at least twice.

    The 19 columns plus ``copies``.  Candidate rows are found by hash first
    (see ``maybe_repeated``), so only rows that may repeat are shuffled in
    full; grouping then treats NULLs as equal and compares values exactly.
    """
    candidates = maybe_repeated(raw.select(*RAW_COLUMNS), RAW_COLUMNS)
    return (
        candidates.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Delivered lines that are not blank and not a JSON object: ``file_name, line_no, line``."""
    return lines.where(~is_blank("line") & ~is_json_object("line")).select("file_name", "line_no", "line")


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Non-blank line texts delivered more than once: ``line, copies, file_names``.

    Texts are compared byte for byte.  Candidate lines are found by hash
    first, so the full texts of lines delivered once are never shuffled.
    ``file_names`` is a set of the files holding the text, bounded by the
    number of files, never by the number of copies.
    """
    candidates = maybe_repeated(lines.where(~is_blank("line")).select("line", "file_name"), ["line"])
    return (
        candidates.groupBy("line")
        .agg(F.count(F.lit(1)).alias("copies"),
             F.sort_array(F.collect_set("file_name")).alias("file_names"))
        .where(F.col("copies") >= 2)
    )


def undeclared_fields(plays: DataFrame) -> DataFrame:
    """Which undeclared fields occur: ``field, type, lines, first_file, last_file``.

    ``plays`` has ``file_name`` and ``undeclared`` (see ``parse_event_fields``).
    ``type`` is the JSON type; a field that came with several has a row for each.
    """
    kind = F.schema_of_variant("value")
    json_type = (
        F.when(F.col("value").isNull() | F.is_variant_null("value"), "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number")
    )
    found = plays.select("file_name", F.explode("undeclared").alias("field", "value")).select("file_name", "field", json_type.alias("type"))
    return found.groupBy("field", "type").agg(
        F.count(F.lit(1)).alias("lines"), F.min("file_name").alias("first_file"), F.max("file_name").alias("last_file"),
    )
