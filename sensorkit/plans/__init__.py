"""Shared plan building blocks and the named jobs over a folder of tables."""
