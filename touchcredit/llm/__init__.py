"""Preparing text corpora and embedding tables for model training.

Each module holds one operator on DataFrames: deduplication of texts and
vectors, quality and toxicity scoring, token counting and encoding, mixing,
sharding and nearest-neighbour search. ``queries`` applies them to the tables
of a data folder.
"""
