"""Brand assignment, cleaning and descriptive statistics for product listings."""
