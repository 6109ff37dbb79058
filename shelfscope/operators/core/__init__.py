"""General-purpose operators that preserve parallelism under key skew."""
