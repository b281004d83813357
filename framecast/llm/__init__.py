"""Prepare text corpora for language-model training: filter, deduplicate, mix, shard and encode.

The operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Unless
documented otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string, and long texts are never truncated.
- A null ``doc_id`` is preserved. Rows with the same id but different text are distinct documents.
- Rows with the same id and text are duplicates of one document, and each gets the same result.
- Empty input produces empty output.
- Extra columns are never read, regardless of their names. Filters pass them through unchanged.
"""
