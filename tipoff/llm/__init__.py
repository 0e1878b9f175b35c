"""Corpus preparation for language-model training: each module is one operator.

Nothing else in the library imports this package.
"""
