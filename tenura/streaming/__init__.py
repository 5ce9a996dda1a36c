"""Structured Streaming jobs for the change feed and dealer files.

Changes can arrive weeks late and must not be dropped, so the jobs do not use watermarks. State is stored in
Parquet tables, where it is not limited by executor capacity. Every write is tagged with its micro-batch ID,
so a batch that Spark replays after a restart is applied exactly once.
"""
