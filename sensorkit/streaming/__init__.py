"""Checkpointed Structured Streaming jobs and their stateful processors."""
