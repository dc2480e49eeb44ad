"""Structured Streaming jobs that update tables as feed files arrive.

No job sets a watermark, because late rows must never be dropped. State is instead bounded per
key, and rows are partially aggregated within each task before being shuffled to the stateful operator.
"""
