"""Incrementally loaded tables of flattened rows and statuses."""
