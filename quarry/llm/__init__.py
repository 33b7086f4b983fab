"""Operators for preparing text corpora that train language models.

Each module holds one operator; :mod:`quarry.llm.jobs` applies them to whole
tables.  Nothing else in the library imports this package.
"""
