"""Byte-pair encoding (BPE) tokenizers loaded from JSON definitions: token counting, encoding and decoding."""
