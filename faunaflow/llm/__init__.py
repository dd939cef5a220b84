"""Operators that turn a raw text corpus into training data for language models.

They take DataFrames with the columns `doc_id`, `text` and, where needed, `source`. Nothing
else in the library depends on this package.
"""
