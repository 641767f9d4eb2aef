"""Shared utilities for text operators."""
