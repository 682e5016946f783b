"""DataFrame-in, DataFrame-out operators of the health pipeline."""
