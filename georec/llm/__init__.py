"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They
share the following conventions, and each documents its own behaviour for other edge cases:

- Null text is treated as an empty string. Texts are never truncated.
- IDs should be unique. Where ordering matters, null IDs sort last.
- An operator that adds columns preserves all other input columns, regardless of their names, and
  overwrites any that share a name with its output columns.
- Empty input produces an empty result with the usual schema.
"""
