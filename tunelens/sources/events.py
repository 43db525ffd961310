"""Read delivered JSON-lines play files with the declared raw schema.

Files are read as text and each line is parsed with ``from_json`` against the
declared 19-field schema: there is no schema-inference pass over the data, no
line is dropped except blank ones, and a line that is not a JSON object (a
truncated write, a proxy error page) becomes an all-NULL row, just as a
permissive reader would keep it.  Parsing stays inside Spark's JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.schema import RAW_COLUMNS, RAW_SCHEMA

_BLANK = r"^\s*$"
#: The column of fields that delivered plays carry beyond the declared ones.
UNDECLARED = "undeclared"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(line: Column | str) -> Column:
    """True for an empty line or one holding only white space."""
    return _col(line).rlike(_BLANK)


def is_json_object(line: Column | str) -> Column:
    """True when the whole line is one JSON object, whatever its fields hold.

    Spark's parser stops after the first value, so the line is also read as an
    array's only item and as a field's value: text after the object fails one.
    """
    line = _col(line)
    return (
        F.json_object_keys(line).isNotNull()
        & (F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1)
        & F.json_object_keys(F.concat(F.lit('{"v":'), line, F.lit("}"))).isNotNull()
    )


def parse_event_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One raw play per non-blank line, typed by the declared raw schema.

    Fields that are missing, ``null`` or of the wrong type (``""`` for a
    number) are NULL; unknown fields are ignored; JSON escapes are decoded and
    text is otherwise kept exactly.  ``keep`` names extra input columns (such
    as a file name) carried in front of the 19 play columns.
    """
    line = F.col(line_col)
    parsed = F.when(is_json_object(line), F.from_json(line, RAW_SCHEMA, {"mode": "PERMISSIVE"}))
    return (
        lines.where(~is_blank(line))
        .select(*keep, parsed.alias("_play"))
        .select(*keep, *[F.col("_play")[c].alias(c) for c in RAW_COLUMNS])
    )


def parse_event_fields(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Like ``parse_event_lines``, with the fields that the schema doesn't declare in ``undeclared``.

    That column maps each such field's name, as spelled, to its value as a
    ``VARIANT``, which keeps numbers, texts, lists and nested objects as they
    came: ``undeclared['client_version']::string``. Lines that are not one JSON
    object have NULL there.
    """
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    line = F.col(line_col)
    fields = F.when(is_json_object(line), F.from_json(line, "map<string,variant>", options))
    names = F.array_except(F.map_keys(fields), F.array(*[F.lit(c) for c in RAW_COLUMNS]))
    undeclared = F.map_from_arrays(names, F.transform(names, lambda name: F.element_at(fields, name)))
    return parse_event_lines(lines.withColumn(UNDECLARED, undeclared), line_col, (*keep, UNDECLARED))


def read_events(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw plays from JSON-lines files under ``path`` (any Spark-readable URI).

    Folders are searched recursively and folder names are not taken as
    partition columns, so a landing layout such as ``yyyy/mm/dd/`` is read
    as plain files.
    """
    paths = [path] if isinstance(path, str) else list(path)
    lines = spark.read.option("recursiveFileLookup", "true").text(paths)
    return parse_event_lines(lines, "value")


def read_listen_events(spark: SparkSession, path: str) -> DataFrame:
    """Typed raw plays stored as Parquet, projected to the 19 raw columns."""
    return spark.read.parquet(path).select(*RAW_COLUMNS)


def read_state_codes(spark: SparkSession, path: str) -> DataFrame:
    """The state dimension: ``state_name, state`` for the 50 states and DC."""
    return spark.read.parquet(path).select("state_name", "state")


def table_path(root: str, name: str) -> str:
    """Path of a table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"
