"""Tests for the factorsieve library."""
