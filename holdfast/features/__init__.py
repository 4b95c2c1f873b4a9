"""The clean layer: dimensions, daily facts, per-user snapshots and churn labels."""
