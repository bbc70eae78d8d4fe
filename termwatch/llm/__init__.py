"""Text corpus preparation for language-model training: filtering, deduplication, tokenisation and sharding.

A document table has an integer ``doc_id`` column and a ``text`` column. All operators follow these conventions:

* Null text is treated as an empty string, and text is never truncated.
* ``with_...`` functions return every input row, including duplicates and null ids, and add one column.
  The caller names that column; it overwrites a column of the same name and leaves all others unchanged.
* ``without_...`` functions return a subset of the input rows, unchanged.
* Empty input produces an empty result with the usual schema.
"""
