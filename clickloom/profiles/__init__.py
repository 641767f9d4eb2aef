"""Classifier that predicts gender and age group from visited domains."""
