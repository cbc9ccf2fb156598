"""Read-only analyses of stored reviews. Each report takes DataFrames and returns a DataFrame."""
