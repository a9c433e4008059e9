"""Structured Streaming jobs that incrementally update stored tables.

Rows can arrive weeks late and must still be processed, so no job uses a watermark. To keep Spark's
state store small, any state that grows with the input is persisted in the tables instead.
"""
