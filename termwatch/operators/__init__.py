"""General-purpose DataFrame operators that handle data skew and return exact results."""
