"""Reusable DataFrame transformations.

Throughout the library, *quotes* are rows with an ``author`` and a ``quote_text``, *lines* are
rows with a ``line_text``, and *counts* are rows ``(author, word, n)``.
"""
