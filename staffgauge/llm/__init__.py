"""Operators that prepare a text corpus for training language models.

Operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns, and null text
is treated as empty. Operators that add columns preserve all rows and existing columns, except that
an output column overwrites an input column of the same name. :mod:`staffgauge.llm.jobs` applies
each operator to a directory of tables.

Nothing else in the library depends on this package.
"""
