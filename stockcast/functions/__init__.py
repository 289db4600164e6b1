"""Column expressions for weeks, quantities and time series stored as arrays."""
