"""Training, tuning and persistence for boosted-tree models."""
