"""Column-level helpers: JSON field typing, text rendering, case rules, keys."""
