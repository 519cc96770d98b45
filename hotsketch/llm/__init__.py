"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame and the names of the columns it works on, and
returns a DataFrame.  ``jobs`` applies them to the tables of a data folder.
Nothing outside this package imports it.
"""
