"""Operators that turn a text corpus into training data for language models.

A document is a row with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as an empty string, and texts are never truncated;
- null or duplicate ``doc_id`` values are preserved, and duplicate rows produce duplicate results;
- empty input produces empty output;
- columns added by an operator overwrite input columns with the same name, and other extra
  columns do not affect the results.
"""
