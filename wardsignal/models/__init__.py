"""Fit, compare, tune, save and explain Spark ML classifiers."""
