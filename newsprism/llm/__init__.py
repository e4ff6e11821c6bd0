"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents, pages or vectors; ``jobs``
applies them to the tables of a folder. Nothing else in the package imports this one.
"""
