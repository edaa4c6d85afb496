"""Text corpus preparation for language-model training: filtering, deduplication, masking, mixing and packing.

Operators take a DataFrame of documents with `doc_id` and `text` columns, and some also read `lang` or `source`.
Unless documented otherwise, all operators handle edge cases the same way:

- Rows with a null `doc_id` are dropped, since they cannot be identified in the output.
- Rows are deduplicated by `doc_id`, keeping the row whose text sorts last.
- A null text has no words. A null `lang` or `source` is treated as a separate language or source.
- Texts are processed in full, regardless of length.
- Columns that an operator does not read are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.

A *word* is a run of characters other than the space and the control characters U+0009 to U+000D.
"""
