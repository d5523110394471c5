"""Forecast ration-kit demand ahead of floods and plan kit allocation with Spark."""

__version__ = "0.1.0"
