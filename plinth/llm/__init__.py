"""Operators for preparing text corpora: archives, quality, duplicates, language, scores, mixing, shards.

Each module holds one operator on any DataFrame with the named columns, and the job that
applies it to a table of a data folder. Nothing outside this subpackage imports it.
"""
