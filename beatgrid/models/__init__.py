"""Forecasts and statistical models, fitted on report counts aggregated in Spark."""
