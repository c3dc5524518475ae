"""Whole runs: one window, a backfill over a range, a rerun of one window."""
