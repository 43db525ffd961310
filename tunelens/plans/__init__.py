"""Whole jobs over a folder of stored tables, each taking (spark, root) and returning a DataFrame."""
