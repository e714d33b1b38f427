"""Text corpus preparation for language model training: deduplication, filtering, scoring, search and packing."""
