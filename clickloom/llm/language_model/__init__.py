"""A hashed maximum-entropy language model, trained and applied on Spark."""
