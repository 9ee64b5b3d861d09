"""DataFrame operators: cleaning, checks, legs, labels, statistics, distributions."""
