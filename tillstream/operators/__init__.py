"""General-purpose DataFrame operators that keep work distributed when keys are heavily skewed."""
