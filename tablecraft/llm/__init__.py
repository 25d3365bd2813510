"""Preparing text corpora for language-model training: archives, quality, duplicates, tokens.

Every operator takes and returns DataFrames.  Nothing else in the package imports this one.
"""
