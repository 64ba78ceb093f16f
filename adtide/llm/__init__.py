"""Preparation of text corpora for language-model training.

Each module is one operator over DataFrames of documents, vectors or messages;
``jobs`` applies them to landed tables.  Nothing else in the library imports
this package.
"""
