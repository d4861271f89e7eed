"""Structured Streaming jobs that incrementally update stored tables as input arrives.

Quotes can arrive years late and must not be dropped, so no watermark is used. State that must be retained
indefinitely is therefore kept in tables, not in executor state. Each micro-batch is a single idempotent
commit, which gives exactly-once results when restarting after any failure.
"""
