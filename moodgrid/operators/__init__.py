"""DataFrame-to-DataFrame operators: matching, aggregation, channels,
time series, prices, quality checks and analytics."""
