"""Quick data profiling of a load, and suggestions for its missing values."""
