"""General-purpose DataFrame operators that give exact results and handle data skew."""
