"""Preparing text collections for language-model training.

Each module holds one operator over a table of documents; ``queries`` applies
them with production settings to the ``documents`` table of a data folder.
"""
