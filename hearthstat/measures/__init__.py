"""Measures derived from survey responses: quantities in kilograms, prices, accounts and panels."""
