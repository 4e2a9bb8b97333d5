"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, an operator that takes ``documents`` reads only the ``doc_id`` and
``text`` columns and follows these rules:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Rows with a null ``doc_id`` cannot be referenced and are dropped.
- Rows are deduplicated by ``doc_id``. If their texts differ, the maximum ``text`` value is kept.
- All other columns are ignored, regardless of name.
- Empty input produces an empty result with the usual schema.

Words, n-grams and lines are identified by hashes of at least 64 bits. Intermediate tables are written
to ``spark.checkpoint.dir``, so the operators tolerate executor loss at any point.
"""
