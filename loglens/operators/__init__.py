"""DataFrame-to-DataFrame operators over raw lines and request tables."""
