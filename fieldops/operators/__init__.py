"""DataFrame-in, DataFrame-out operators: cleaning, merging, filtering and reporting."""
