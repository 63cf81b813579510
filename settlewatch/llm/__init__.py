"""Transformations that prepare text corpora for language model training.

All modules follow the same conventions. A document is a row with ``doc_id`` and ``text``. Words are
delimited by ASCII whitespace. Texts are never truncated, and invalid UTF-8 bytes are treated as
U+FFFD. Functions named ``with_...`` return one row per input row, including duplicates, and keep all
input columns; added columns overwrite existing ones of the same name. Functions that filter or
upsample documents leave their columns unchanged. Empty input produces empty output.
"""
