"""Audience and content analytics on Spark: ratings, recommendations, affinity and segments."""

__version__ = "0.1.0"
