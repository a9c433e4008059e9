"""Operators that turn raw documents into training data for language models.

In addition to their own docstrings, all operators follow these conventions:

- Texts are never truncated. Null text is treated as an empty string, and invalid UTF-8 bytes are
  treated as U+FFFD.
- Operators that add columns return one row per input row, including duplicates. Added columns
  overwrite input columns of the same name; all others pass through unchanged, including nulls.
- Empty input produces an empty result with the usual schema.
"""
