"""Summary reports for pipeline operators and consumers of the training table."""
