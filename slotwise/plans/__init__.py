"""Jobs: each reads a data folder, composes operators and returns the result DataFrame."""
