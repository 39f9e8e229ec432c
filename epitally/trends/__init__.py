"""Surveillance indicators computed on deduplicated time series with restatements applied."""
