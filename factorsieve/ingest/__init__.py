"""Ingest raw feeds into the store's tables.

Symbols are matched exactly, without trimming or case folding. Securities are last-write-wins;
prices, fundamentals and estimates are first-write-wins. Feeds are deduplicated by key before any
join, so frequently polled symbols do not cause join skew.
"""
