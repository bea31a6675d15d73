"""Preparing text corpora for training language models: filtering, de-duplication, mixing, tokens and shards."""
