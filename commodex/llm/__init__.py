"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function over DataFrames of documents, pages or
vectors, and the job that applies it to the tables of a folder.
"""
