"""Equity factor screening on Spark: load market feeds, compute factors and rank securities."""

__version__ = "0.1.0"
