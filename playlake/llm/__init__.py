"""Preparing text corpora for language-model training: filtering, deduplication, scoring and packing.

Each module holds one operator over plain DataFrames; `queries` applies them
to the tables of a corpus folder.
"""
