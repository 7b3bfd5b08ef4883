"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. All operators follow these
conventions and document any additional behavior in their own docstrings:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. When they are passed through, an output column overwrites
  an input column of the same name.
- Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.

Nothing else in the library imports this subpackage.
"""
