"""Conversion of hospital encounter files and analysis of patient timelines on Spark."""

__version__ = "0.1.0"
