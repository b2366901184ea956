"""Relational operators over the tracking store's DataFrames.

Every operator takes and returns DataFrames and triggers no action, except where a
docstring says it materializes an intermediate result to fix an ordering.
"""
