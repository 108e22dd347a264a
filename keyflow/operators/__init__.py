"""Domain-neutral operators: masking, routing, joins, scans, windows, rankings."""
