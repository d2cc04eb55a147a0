"""General-purpose DataFrame operators that stay distributed when keys are heavily skewed."""
