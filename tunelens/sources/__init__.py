"""Readers and writers: delivered JSON-lines play files, stored tables, the state dimension."""
