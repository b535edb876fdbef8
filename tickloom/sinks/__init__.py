"""Idempotent writers for text reports and Parquet tables."""
