"""Operators for preparing text corpora: filters, joins, scans and encoders over document tables."""
