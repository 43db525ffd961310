"""Load jobs: delivered JSON-lines play files into the month-partitioned listens table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelens.operators.cleaning import clean_listens
from tunelens.operators.repeats import distinct_rows
from tunelens.sources.curated import read_listens, write_listens, write_new_listens
from tunelens.plans.tables import listens_cte_sql, log_lines, raw_plays
from tunelens.schema import CLEAN_COLUMNS, PLAY_MARKS, RAW_SCHEMA
from tunelens.sources.events import parse_event_lines, read_events


def scan_json_events(spark: SparkSession, landing: str) -> DataFrame:
    """Raw plays from every delivered file under ``landing``, nothing dropped."""
    return read_events(spark, landing)


def load_json_events(spark: SparkSession, landing: str, table: str, load_id: str | None = None) -> DataFrame:
    """Read, clean and store delivered files as one load of the listens table; return the stored table.

    Rows of other loads stay. The same ``load_id``, by default ``landing``,
    replaces exactly what it stored before: a delivery can be corrected by
    loading it again.
    """
    write_listens(clean_listens(read_events(spark, landing)), table, load_id or landing)
    return read_listens(spark, table)


def merge_distinct_plays(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Store every play of ``listen_events`` and ``listen_log_lines`` once at ``table``; return the stored table.

    Rows without any value, such as unreadable lines, are left out. A rerun
    stores the same rows.
    """
    delivered = clean_listens(parse_event_lines(log_lines(spark, root)))
    write_listens(distinct_rows(clean_listens(raw_plays(spark, root)).dropna("all"), PLAY_MARKS), table, "history")
    write_new_listens(delivered.dropna("all"), table, "delivered")
    return read_listens(spark, table)


# ------------------------------------------------------------------------
# Reference SQL (DuckDB): the delivered lines of ``listen_log_lines`` parsed
# with the declared raw schema, one row per non-blank line.

def _field_sql(name: str, kind: str) -> str:
    value = f"json_extract(j, '$.\"{name}\"')"
    if kind == "string":
        return (f"CASE WHEN json_type({value}) IN ('NULL') OR {value} IS NULL THEN NULL "
                f"ELSE json_extract_string(j, '$.\"{name}\"') END AS {name}")
    if kind == "bigint":
        return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT') THEN CAST({value} AS BIGINT) END AS {name}"
    return (f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({value} AS DOUBLE) END "
            f"AS {name}")


_RAW_KINDS = [(f.name, f.dataType.simpleString()) for f in RAW_SCHEMA.fields]

JSON_EVENTS_CTE_SQL = f"""
delivered AS (
  SELECT CASE WHEN coalesce(try(json_type(line)), '') = 'OBJECT' THEN CAST(line AS JSON) END AS j
  FROM listen_log_lines WHERE NOT regexp_full_match(line, '\\s*')
),
json_events AS (
  SELECT {', '.join(_field_sql(n, k) for n, k in _RAW_KINDS)} FROM delivered
)"""

LISTEN_EVENTS_JSON_SCAN_SQL = f"WITH {JSON_EVENTS_CTE_SQL} SELECT * FROM json_events"

LISTEN_JSON_INGEST_SQL = (f"WITH {JSON_EVENTS_CTE_SQL}, {listens_cte_sql('json_events', 'delivered_listens')} "
                          "SELECT * FROM delivered_listens")

MONTH_MERGE_SQL = (f"WITH {JSON_EVENTS_CTE_SQL}, {listens_cte_sql('json_events', 'delivered_listens')}, "
                   f"{listens_cte_sql('listen_events', 'stored_listens')} "
                   "SELECT * FROM stored_listens UNION ALL SELECT * FROM delivered_listens")

DISTINCT_PLAYS_SQL = f"""SELECT DISTINCT * FROM ({MONTH_MERGE_SQL})
WHERE {' OR '.join(f'{c} IS NOT NULL' for c in CLEAN_COLUMNS)}"""
