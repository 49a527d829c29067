"""Structured Streaming jobs that keep warehouse tables up to date.

Records can arrive weeks late and must not be dropped, so no job uses a watermark. History is therefore stored in the
tables rather than in an unbounded state store. Each micro-batch idempotently reprocesses only the affected keys and
days, which turns Spark's at-least-once batches into exactly-once results.
"""
