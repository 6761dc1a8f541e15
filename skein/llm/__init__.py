"""Preparing text corpora for language-model training.

Each module holds one operator on plain DataFrames: near-duplicate and
repeated-text removal, quality rules, source mixing, sharding, web archives,
licence and secret scans, benchmark decontamination.  ``jobs`` applies them to
tables stored under a folder.
"""
