"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Unless its docstring says otherwise:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Rows with a null id are processed normally and keep the null. When ids determine which row is
  retained, null ids rank last.
- Reports have one row per input row, so duplicate rows are reported once per occurrence.
- Other columns are never read, regardless of their names. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
