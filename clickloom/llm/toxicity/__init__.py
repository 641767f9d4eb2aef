"""Span- and document-level toxicity detection with a conditional random field weakly supervised by document labels."""
