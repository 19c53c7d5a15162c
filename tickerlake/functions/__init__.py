"""Column-level building blocks: parsing, dates and renderings."""
