"""Preparing text corpora for language-model training.

Each module holds one operator with its own interface; ``queries`` applies
them to the corpus tables of a folder.
"""
