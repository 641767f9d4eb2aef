"""Text preprocessing for LLM training: extraction, filtering, deduplication, scoring, search and tokenization.

Operators read ``doc_id`` and ``text`` from documents, or ``url`` and ``html`` from pages. Unless documented
otherwise, all operators follow these conventions:

* Null text is treated as an empty string. Text is never truncated.
* Empty input produces an empty result with the usual schema.
* Row-level operators return every input row, including duplicates, with their results appended as columns.
  An input column with the same name as a result column is overwritten; all others pass through unread.
* Cross-document operators return ``doc_id`` and their result columns. They read only the ``doc_id`` and ``text``
  input columns.

Nothing else in the library depends on this package.
"""
