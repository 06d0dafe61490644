"""Preparation of text corpora for language-model training.

Operators take and return DataFrames; ``jobs`` holds the runnable forms that read the
``documents``, ``labels`` and ``embeddings`` tables under a folder.  Nothing else in the
library imports this subpackage.
"""
