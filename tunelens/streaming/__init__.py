"""Structured Streaming jobs: live panels, listening sessions and incremental loading."""
