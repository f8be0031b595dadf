"""Text corpus preprocessing for language model training.

Operators take a DataFrame with `doc_id` and `text` columns. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- each row is treated as a separate document, even if its `doc_id` is null or duplicated;
- empty input produces an empty result with the usual schema;
- other columns are ignored regardless of name, and filters pass them through unchanged.

Nothing else in the library imports this package.
"""
