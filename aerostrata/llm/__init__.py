"""Operators that turn a text corpus into training data. Nothing else in the library depends on them.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text`` columns and follow these rules:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Reports return one row per input row, even if ``doc_id`` is null or duplicated, and ignore other columns.
- Filters preserve all input columns, regardless of their names.
- Empty input produces an empty result with the usual schema.
- Results are independent of row order and partitioning.
"""
