"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents or web pages; `jobs`
applies them to the stored tables of a data folder.
"""
