"""Domain-independent DataFrame operators designed to handle skewed keys."""
