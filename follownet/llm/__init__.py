"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a DataFrame of documents and the job that
applies it to the stored tables.  Nothing outside this package imports it.
"""
