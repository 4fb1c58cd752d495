"""Predict the star rating a user would give a business, with Spark."""

__version__ = "0.1.0"
