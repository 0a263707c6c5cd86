"""Multi-stage jobs: caption themes, the sentiment model and the trend report."""
