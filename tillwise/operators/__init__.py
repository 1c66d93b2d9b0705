"""DataFrame operators that preserve parallelism on skewed keys."""
