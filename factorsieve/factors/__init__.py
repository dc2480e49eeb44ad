"""Per-security factor tables used by the screens, research jobs and models.

Fact tables are unique on security and date, so the size of a per-security window partition depends on
history length, not universe size. There is no trading calendar: lags and window frames are row-based.
"""
