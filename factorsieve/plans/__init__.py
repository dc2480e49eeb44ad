"""Multi-step scheduled jobs: loading, daily ranking, publishing and reporting."""
