"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing and token export.

Operators take a DataFrame of documents with a BIGINT ``doc_id`` and a STRING ``text``. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- every row is treated as a document, even if its ``doc_id`` is null or duplicated;
- other columns pass through, but any with the same name as an output column is overwritten;
- empty input produces an empty result with the usual schema.

The rest of the library does not depend on this package.
"""
