"""Reusable table operators: audits, sequences, cleaning, statistics, metrics."""
