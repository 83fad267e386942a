"""Text corpus preprocessing for language-model training. Nothing else in the library depends on this package.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, they follow these rules:

- Null text is treated as an empty string, and text is never truncated.
- Each input row produces one output row. Duplicate rows get identical results, and a null ``doc_id`` is preserved.
- Empty input produces an empty result with the usual output schema.
- Other input columns pass through. An output column overwrites an input column of the same name, and operators that
  only filter rows leave all columns unchanged.
"""
