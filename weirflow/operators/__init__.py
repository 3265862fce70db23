"""General-purpose DataFrame operators. None requires an entire group in one task, even for heavily skewed keys."""
