"""Operators that prepare a text corpus for training language models.

Documents are rows with `doc_id` and `text` columns. Unless documented otherwise, all operators
handle edge cases the same way:

- Null text is treated as an empty string, and long text is never truncated.
- Rows with a null id are dropped. Rows that share an id are deduplicated, keeping the one with the
  lexicographically greatest text.
- Ties between documents are broken in favour of the smaller id.
- Empty input produces an empty result with the usual schema.
- Other columns are never read. If they are passed through, output columns overwrite any with the same name.
"""
