"""Structured Streaming versions of the store jobs.

Each stream keeps its state (seen keys, running totals, remaining stock) in Spark's
checkpoint location or in tables it writes itself, so a restarted query continues where
it stopped without counting or placing anything twice.
"""
