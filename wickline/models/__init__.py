"""Per-series and market-wide models fitted to the stored candles."""
