"""Full-text search: analysis, inverted indexes and ranking."""
