"""Benchmark models fitted on the daily tables."""
