"""Feature attribution for churn scores."""
