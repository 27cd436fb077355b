"""Domain-independent relational operators that are robust to key skew."""
