"""Structured Streaming forms of the jobs: stateful counts, tables and feeds that survive restarts."""
