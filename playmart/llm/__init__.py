"""Operators that turn raw documents, pages and conversations into training data.

Each module holds one operator with a general interface; `jobs` applies them to the
tables of a data folder. Text is split and hashed in `words`, ids come from `encoding`.
"""
