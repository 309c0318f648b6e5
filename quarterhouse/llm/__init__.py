"""Operators for preparing language model training data from a document corpus.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. The
following rules apply to all operators; see each docstring for operator-specific behavior.

- Null text is treated as an empty string, and invalid UTF-8 bytes are treated as U+FFFD.
- Text is never truncated, regardless of length.
- Every row produces a result, even if its ``doc_id`` is null or duplicated.
- Other columns are never read, regardless of their names and values. Reports omit them, and
  operators that return documents pass them through unchanged.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
