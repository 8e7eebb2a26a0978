"""Jobs that build, roll back, clean up and repair the warehouse, and refresh its derived tables."""
