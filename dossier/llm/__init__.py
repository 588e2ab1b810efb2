"""Operators that prepare training text: near-duplicate removal, classifiers,
licence scans, search, source mixing, packing and token files."""
