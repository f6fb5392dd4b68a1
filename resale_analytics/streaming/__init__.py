"""Structured Streaming jobs over landed pages, with checkpointed progress."""
