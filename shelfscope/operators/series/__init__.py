"""Resampling, descriptive statistics, tests and forecasts for many search-interest series at once.

Work is partitioned by series. Duplicate and revised points are deduplicated first, after which a
series has at most one value per calendar day and always fits in a single task.
"""
