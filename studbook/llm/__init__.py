"""Operators that turn crawled pages and documents into training data for language models.

They share these conventions:

- Null text is treated as an empty string.
- Added columns overwrite existing columns of the same name. All other columns are preserved.
- Documents are ordered by id, nulls last. Rows with the same id but different text are distinct
  documents, with a hash of the text as the tiebreaker. Rows with the same id and text are
  duplicates of one document, and each gets that document's result.
- Empty input produces an empty result with the usual schema.
"""
