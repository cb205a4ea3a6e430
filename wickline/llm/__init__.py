"""Text corpus preparation for language model training: cleaning, deduplication, scoring and tokenization.

Operators take a DataFrame of documents with a long ``doc_id`` and a string ``text``. Unless documented otherwise,
they follow these conventions:

- Every input row is returned, including duplicates and rows with a null id, with results added as new columns.
- A result column overwrites an input column of the same name. All other columns pass through, regardless of name.
- Null text is treated as an empty string, and long texts are never truncated.
- An empty input produces an empty result with the usual schema.
- Spans are zero-based code point offsets with an exclusive end.
"""
