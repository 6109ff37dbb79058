"""Jobs that span prices, reviews and search interest."""
