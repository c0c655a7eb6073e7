"""Corpus operators for language-model training data.

Each module holds one operator and the job that runs it over the tables of a
folder.  ``documents`` tables have the columns ``doc_id, text, lang, source,
n_chars``; operators need ``doc_id`` and ``text`` only and carry the rest along.
"""
