"""Customer retention analytics on Spark: features, churn risk, explanations and uplift."""

__version__ = "0.1.0"
