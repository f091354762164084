"""Operators that turn a raw text corpus into training data.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Reporting operators read only
the columns they specify. Operators that return documents pass all other columns through,
regardless of name. Nothing else in the library depends on this package.
"""
