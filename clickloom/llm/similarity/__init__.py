"""Near-duplicate detection using an exact n-gram Jaccard self-join."""
