"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents, pages or token
files: what to keep, what to remove, what to mask and how to mix.
"""
