"""Jobs and named queries built from the operators."""
