"""Preparing text corpora for language-model training: filtering, deduplication, mixing, sharding.

Every operator takes and returns Spark DataFrames; ``cohortkit.llm.queries`` applies them to the
tables of a folder with production settings. Nothing outside this package imports it.
"""
