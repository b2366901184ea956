"""Operators that turn a raw text corpus into training data.

Each module holds one operator with its own interface; `jobs` has the corpus queries
built on them, each taking (spark, folder of tables).
"""
