"""Operators for preparing training text: filters, fingerprints, tokens, extraction, scans, packing and sharding."""
