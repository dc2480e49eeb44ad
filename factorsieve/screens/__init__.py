"""Stock screens: factor tables enriched with tickers and sectors, then ranked and sorted for reporting."""
