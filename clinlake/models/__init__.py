"""Predictive models and anomaly scores, trained and applied with Spark."""
