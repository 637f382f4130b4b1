"""Regression estimators. Each fits all of its groups together from aggregated moments."""
