"""Churn model training, persistence, scoring and evaluation."""
