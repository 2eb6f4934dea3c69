"""Nearest neighbour search by inner product, using partitions learned from a k-NN graph."""
