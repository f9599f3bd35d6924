"""DataFrame-to-DataFrame operators. Each handles all tags at once."""
