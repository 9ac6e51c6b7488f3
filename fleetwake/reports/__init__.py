"""Read-only, source-agnostic reports that take DataFrames and return a DataFrame."""
