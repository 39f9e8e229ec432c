"""Statistical models: per-series fits, curve comparisons, and trained forecasting models."""
