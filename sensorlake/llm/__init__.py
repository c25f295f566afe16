"""Operators for preparing text corpora: filtering, deduplication, mixing, tokenizing, sharding.

``jobs`` holds the runnable queries; every other module holds one operator.
"""
