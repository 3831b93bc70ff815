"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents, pages or
conversations. Corpus-wide work (counts, joins, groups) is done by Spark;
numpy works on the bytes of one bounded block of texts at a time.
"""
