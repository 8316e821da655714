"""Operators that turn a web crawl into training data for language models.

Each operator reads only the specified columns, so extra columns never affect it, regardless of
their names. ``jobs`` runs each operator on a directory of tables. See this package's README.md.
"""
