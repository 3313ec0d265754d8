"""Trend reports on events, sentiment and coverage across the landed dates."""
