"""Operators that prepare text corpora for training language models: scoring, deduplication,
source mixing, packing, and scans of URLs and secrets."""
