"""DataFrame operators: decoding, filtering, deduplication, state and capture."""
