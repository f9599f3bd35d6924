"""Baseline models that measure the predictive value of the training table's features."""
