"""Column-level building blocks: spans, annotations, hashes."""
