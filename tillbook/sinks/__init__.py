"""Sinks for atomically published tables and the bookkeeper's report files."""
