"""CLI entry point. Run with ``python -m factorsieve``, or pass this file to ``spark-submit``."""

from factorsieve.cli import main

main()
