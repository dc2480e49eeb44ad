"""Construct portfolio weights from factors."""
