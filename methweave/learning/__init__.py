"""Regression models, trained for all samples at once from statistics aggregated in Spark."""
