"""Operators that turn crawled documents into training data for language models.

Documents are rows with an integer `doc_id` and a string `text`. Unless documented otherwise, every
operator follows these rules:

- Null text is treated as an empty string, and texts are never truncated.
- Ids may be duplicated or null. Every row is a document, and gets its own row in the result.
- Operators read only the columns they specify, so other columns cannot cause name collisions.
  Functions that filter or rewrite documents pass those columns through unchanged.
- Empty input produces an empty result with the usual schema.
"""
