"""Evaluate models against human labels, each other and historical baselines."""
