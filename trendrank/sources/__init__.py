"""Readers for stored tables and raw export files."""
