"""Operators that turn a web crawl into training data for language models.

All operators follow the same conventions. Null text is treated as an empty string. Each input row is
given its own result, including duplicates, and empty input produces empty output. Other columns are
passed through, unless they share a name with an output column, in which case they are overwritten.
"""
