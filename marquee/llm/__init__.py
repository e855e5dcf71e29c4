"""Operators that turn a raw document collection into training data: language
and quality selection, fingerprints and near-duplicate removal, source mixing,
tokenization, sharding and web archives. Nothing outside this package uses it.
"""
