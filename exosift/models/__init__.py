"""Classifiers and their features: training, tuning, saving, loading and scoring."""
