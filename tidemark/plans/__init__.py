"""Runnable jobs: each reads a backup source folder, applies operators and returns a DataFrame,
writing indexes, published deltas or stored tables where the job calls for it."""
