"""Dashboard metrics: overview, hospital strain, testing and demography."""
