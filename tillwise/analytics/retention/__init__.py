"""Customer retention, churn and value analytics."""
