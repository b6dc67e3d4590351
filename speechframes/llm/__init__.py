"""Preparing text corpora for language-model training: deduplication, filtering, tokenising and packing.

Every operator takes DataFrames and column names and returns a DataFrame;
``jobs`` applies each one to the tables of a folder.
"""
