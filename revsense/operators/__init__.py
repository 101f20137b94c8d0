"""DataFrame operators: features, labels, sampling, models, tuning and metrics."""
