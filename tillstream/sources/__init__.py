"""Data sources and sinks: messages, exported tables, the warehouse and the archive."""
