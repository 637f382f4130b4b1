"""Household panel analytics on Spark, from survey processing to consumption insurance tests."""

__version__ = "0.1.0"
