"""Batch and streaming readers for the quote feed, the topic and the market tables."""
