"""Source file readers and output table storage."""
