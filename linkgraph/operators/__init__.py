"""Graph operators: extraction, enrichment, algorithms, statistics, patterns and paths."""
