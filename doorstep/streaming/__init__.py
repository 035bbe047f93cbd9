"""Structured Streaming jobs that keep audit results up to date as data arrives.

Each job takes streaming DataFrames and returns a ``DataStreamWriter``; the caller configures the
checkpoint and trigger, or passes the writer to ``runs.drain``. Attempts can arrive weeks late
and must still be counted, so no job uses a watermark. Every sink is idempotent, so replaying a
micro-batch after a restart has no effect.
"""
