"""Listening analytics on Spark: clean raw music plays and compute dashboard tables.

Subpackages:

- ``sources``: read delivered JSON-lines play files and stored tables, write
  the month-partitioned listens table.
- ``functions``: column expressions (encoding repair, UTC calendar parts,
  labels).
- ``operators``: DataFrame-to-DataFrame transformations (rankings, KPIs,
  relabel, maps, quality checks, estimates, prompts).
- ``plans``: whole jobs over stored tables, taking ``(spark, root)``.
- ``streaming``: Structured Streaming versions of the live panels.
"""
