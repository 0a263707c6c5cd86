"""DataFrame operators: features, trends, engagement patterns, metrics, audits, records."""
