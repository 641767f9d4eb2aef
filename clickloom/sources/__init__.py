"""Data sources and sinks: topics, text files, published outputs and stored tables."""
