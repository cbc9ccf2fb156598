"""Corpus preparation for language-model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Those named ``with_...`` add
columns to their input, replacing any of the same name, without a shuffle. The others return a new, narrow DataFrame
and read only the columns they name. A word is a sequence of characters other than ASCII whitespace.
"""
