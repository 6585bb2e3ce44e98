"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames; `jobs` holds the named jobs that
apply the operators to the tables of a folder.
"""
