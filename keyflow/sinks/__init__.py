"""Output side: record encoding for topics, text lines, and idempotent table writes."""
