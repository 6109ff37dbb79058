"""Market intelligence for consumer electronics on Spark: prices, reviews and search interest."""

__version__ = "0.1.0"
