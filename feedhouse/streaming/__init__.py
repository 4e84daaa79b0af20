"""Structured Streaming jobs. Each run processes new input since the last run and then stops."""
