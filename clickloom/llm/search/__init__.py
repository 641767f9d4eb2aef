"""Exact top-k BM25 search over a sharded inverted index."""
