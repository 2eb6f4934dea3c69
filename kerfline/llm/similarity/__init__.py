"""Near-duplicate document and line detection: MinHash, LSH banding, verification and union-find."""
