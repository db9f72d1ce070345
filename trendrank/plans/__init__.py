"""Batch jobs over export lines, trending records and snapshots."""
