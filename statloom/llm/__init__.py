"""Corpus preparation for language model training: archiving, counting, filtering, deduplication and packing.

Most operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Null text is
treated as empty. Other columns are either ignored or passed through unchanged, regardless of name.
"""
