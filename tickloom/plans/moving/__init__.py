"""Moving statistics, bars and other time-series price aggregations."""
