"""Fitted models: lifetime value, churn risk, support load and seasonal trends."""
