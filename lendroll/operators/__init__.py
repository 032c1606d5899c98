"""Generic DataFrame operators: rollups, quantiles, ordering, sampling,
encoding, profiling, metrics and attribution."""
