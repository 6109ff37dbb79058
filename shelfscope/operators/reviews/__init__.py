"""Sentiment scoring, model evaluation, and trend and complaint analysis for competitor reviews."""
