"""Preparation of text corpora for training language models: quality rules,
language identification, de-duplication, scoring, tokenising and packing.

Nothing outside this subpackage imports it.
"""
