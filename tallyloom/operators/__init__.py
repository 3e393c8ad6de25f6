"""Dataset-agnostic DataFrame transformations that take column names as parameters."""
