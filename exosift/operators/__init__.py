"""DataFrame operators for profiling, cleaning, feature engineering and evaluation."""
