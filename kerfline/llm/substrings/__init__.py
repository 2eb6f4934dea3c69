"""Exact deduplication of lines, paragraphs and long substrings within and across documents."""
