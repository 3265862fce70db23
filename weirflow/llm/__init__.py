"""Text corpus preparation for language model training: filtering, deduplication, scoring, mixing and packing.

Operators take and return DataFrames. ``queries`` applies each to a directory of tables with production settings.
Nothing else in the library imports this package.
"""
