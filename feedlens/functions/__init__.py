"""Column-level functions: text cleaning, tags, engagement arithmetic and time."""
