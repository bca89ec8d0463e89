"""Batch jobs that write tables: loads, backfills, late merges, repairs and derived summaries."""
