"""Maintenance jobs for store corrections that the load cannot make, as it only inserts and overwrites."""
