"""Read-only reports. Each takes DataFrames as input and returns a DataFrame."""
