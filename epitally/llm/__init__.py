"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Nothing else in the library
imports this subpackage; its README describes each operator.
"""
