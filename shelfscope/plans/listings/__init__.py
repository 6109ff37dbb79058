"""Price study jobs that build the dataset and reports from feeds, API calls and store pages."""
