"""Readers: stored tables, landed file folders, message topics, in-memory rows and generators."""
