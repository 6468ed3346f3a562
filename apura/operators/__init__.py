"""DataFrame-in, DataFrame-out operators: loads, merges, analytics, search, maps."""
