"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless its
docstring says otherwise, it handles edge cases as follows:

- Null text is treated as empty, and long texts are never truncated.
- A document is identified by its id and text together. Duplicate rows are preserved and get the
  same result. Rows that share only the id are different documents. Null ids sort last.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. A column with the same name as an output column is overwritten.
"""
