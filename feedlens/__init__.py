"""feedlens: Spark jobs for social-media post analytics.

Posts land as a table or arrive on a topic; feedlens cleans them, derives text,
engagement and time features, ranks trending hashtags, finds peak hours and viral posts,
clusters captions into themes, trains and applies a sentiment classifier, and assembles the
trend report and dashboard metrics, all as DataFrame, Spark ML and Structured Streaming jobs.
"""

__version__ = "0.1.0"
