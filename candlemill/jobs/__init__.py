"""Batch jobs that write to a store.

Each table write is atomic and idempotent, so an interrupted job can always be rerun to
completion without creating duplicates.
"""
