"""Prepare text corpora for language model training: archiving, cleaning, deduplication, scoring and packing.

Operators take a DataFrame of documents (integer ``doc_id`` and ``text``) or of pages (``page_id``,
``url`` and ``html``). Unless documented otherwise, null text is treated as empty, ids may be null or
duplicated, every input row counts as a document, and empty input produces empty output. Extra
columns, regardless of name, are ignored by operators that report on documents and passed through
unchanged by those that return documents.
"""
