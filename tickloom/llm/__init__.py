"""Text preprocessing for LLM training: extraction, cleaning, deduplication, privacy, packing and sharding.

Operators take and return DataFrames. Document tables have an integer ``doc_id`` column and a ``text`` column. Nothing
else in the library depends on this package.
"""
