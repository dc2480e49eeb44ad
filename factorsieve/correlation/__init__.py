"""Correlation analysis of security returns over the last 120 trading days."""
