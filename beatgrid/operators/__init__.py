"""Domain-agnostic DataFrame operators: spatial joins, constraints, time series and clustering."""
