"""Structured Streaming jobs: arrivals, refined refresh, receipts and invocation totals.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch idempotently (a replayed batch rewrites the same output), so a
stop and restart at any point loses nothing and counts nothing twice.
"""
