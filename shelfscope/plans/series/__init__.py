"""Trend analysis jobs that resample, test and forecast each requested search interest series."""
